-- Sales revenue, units and lines per category and calendar quarter.
WITH sale AS (
  SELECT l.order_detail_id, o.order_id, o.customer_id, o.order_date AS date, p.product_id,
         l.quantity, p.price, p.price * l.quantity AS amount
  FROM shop_order_lines l
  JOIN shop_orders o ON o.order_id = l.order_id
  JOIN shop_products p ON p.product_id = l.product_id
  WHERE l.quantity > 0 AND p.price > 0
)
SELECT c.category_name, CAST(year(s.date) AS INT) AS year, CAST(quarter(s.date) AS INT) AS quarter,
       CAST(sum(s.amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(s.quantity) AS BIGINT) AS units,
       CAST(count(*) AS BIGINT) AS lines
FROM sale s
JOIN shop_products p ON p.product_id = s.product_id
LEFT JOIN shop_categories c ON c.category_id = p.category_id
GROUP BY 1, 2, 3
