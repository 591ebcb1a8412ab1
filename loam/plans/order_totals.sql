-- Each order with the sum of its priced lines; NULL without any.
SELECT o.*, CAST(t.total AS DECIMAL(10,2)) AS total_price
FROM shop_orders o LEFT JOIN (
  SELECT l.order_id, sum(p.price * l.quantity) AS total
  FROM shop_order_lines l JOIN shop_products p ON p.product_id = l.product_id
  GROUP BY l.order_id) t ON t.order_id = o.order_id
