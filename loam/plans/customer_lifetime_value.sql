-- Orders, revenue and first and last sale date per known customer.
WITH sale AS (
  SELECT o.order_id, o.customer_id, o.order_date AS date, p.price * l.quantity AS amount
  FROM shop_order_lines l
  JOIN shop_orders o ON o.order_id = l.order_id
  JOIN shop_products p ON p.product_id = l.product_id
  WHERE l.quantity > 0 AND p.price > 0
)
SELECT s.customer_id, CAST(count(DISTINCT s.order_id) AS BIGINT) AS orders,
       CAST(sum(s.amount) AS DECIMAL(20,2)) AS revenue, min(s.date) AS first_sale_date,
       max(s.date) AS last_sale_date
FROM sale s WHERE s.customer_id IN (SELECT customer_id FROM shop_customers)
GROUP BY s.customer_id
