-- Orders re-pointed at the smallest customer_id sharing the (trimmed, any case) email.
WITH m AS (
  SELECT customer_id AS old_key, min(customer_id) OVER (PARTITION BY lower(trim(email))) AS new_key
  FROM shop_customers
)
SELECT o.order_id, coalesce(m.new_key, o.customer_id) AS customer_id, o.order_date, o.extracted_at
FROM shop_orders o LEFT JOIN m ON m.old_key = o.customer_id
