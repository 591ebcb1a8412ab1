-- Products whose units sold in 2024 exceed their stock.
WITH sale AS (
  SELECT o.order_date AS date, p.product_id, l.quantity
  FROM shop_order_lines l
  JOIN shop_orders o ON o.order_id = l.order_id
  JOIN shop_products p ON p.product_id = l.product_id
  WHERE l.quantity > 0 AND p.price > 0
), sold AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold FROM sale WHERE year(date) = 2024 GROUP BY 1
)
SELECT p.product_id, p.product_name, s.units_sold, p.available_quantity,
       CAST(s.units_sold - p.available_quantity AS BIGINT) AS shortfall
FROM sold s JOIN shop_products p ON p.product_id = s.product_id
WHERE p.available_quantity < s.units_sold
