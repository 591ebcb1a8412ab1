-- Each supplier's sales revenue and its share of all sales revenue.
WITH sale AS (
  SELECT p.product_id, p.supplier_id, p.price * l.quantity AS amount
  FROM shop_order_lines l
  JOIN shop_orders o ON o.order_id = l.order_id
  JOIN shop_products p ON p.product_id = l.product_id
  WHERE l.quantity > 0 AND p.price > 0
)
SELECT s.supplier_id, s.supplier_name, CAST(sum(x.amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(x.amount) AS DOUBLE) / (SELECT CAST(sum(amount) AS DOUBLE) FROM sale) AS share
FROM sale x JOIN shop_suppliers s ON s.supplier_id = x.supplier_id
GROUP BY s.supplier_id, s.supplier_name
