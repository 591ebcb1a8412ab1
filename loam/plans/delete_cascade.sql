-- Order lines left after deleting bad-email customers (with their orders) and unpriced products.
WITH dc AS (
  SELECT customer_id FROM shop_customers
  WHERE NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
), ro AS (
  SELECT order_id FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM dc)
), dp AS (
  SELECT product_id FROM shop_products WHERE price <= 0
)
SELECT * FROM shop_order_lines l
WHERE NOT EXISTS (SELECT 1 FROM ro WHERE ro.order_id = l.order_id)
  AND NOT EXISTS (SELECT 1 FROM dp WHERE dp.product_id = l.product_id)
