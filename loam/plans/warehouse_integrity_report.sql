-- Violations per table and kind across the raw feeds.
WITH parts AS (
  SELECT 'shop_customers' AS table_name, 'not_null' AS kind, count(*) AS violations FROM shop_customers WHERE birth_date IS NULL
  UNION ALL SELECT 'shop_products', 'not_null', count(*) FROM shop_products WHERE available_quantity IS NULL
  UNION ALL SELECT 'shop_suppliers', 'unique',
    (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM shop_suppliers GROUP BY contact_phone))
    + (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM shop_suppliers GROUP BY contact_email))
  UNION ALL SELECT 'shop_products', 'unique', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM shop_products WHERE product_name IS NOT NULL GROUP BY product_name))
  UNION ALL SELECT 'shop_categories', 'unique', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM shop_categories WHERE category_name IS NOT NULL GROUP BY category_name))
  UNION ALL SELECT 'shop_customers', 'length',
    (SELECT count(*) FROM shop_customers WHERE length(email) > 60) + (SELECT count(*) FROM shop_customers WHERE length(address) > 255)
  UNION ALL SELECT 'shop_products', 'foreign_key',
    (SELECT count(*) FROM shop_products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM shop_categories))
    + (SELECT count(*) FROM shop_products WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM shop_suppliers))
  UNION ALL SELECT 'shop_orders', 'foreign_key', (SELECT count(*) FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers))
  UNION ALL SELECT 'shop_order_lines', 'foreign_key',
    (SELECT count(*) FROM shop_order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders))
    + (SELECT count(*) FROM shop_order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products))
  UNION ALL SELECT 'shop_rentals', 'foreign_key', (SELECT count(*) FROM shop_rentals WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers))
  UNION ALL SELECT 'shop_rental_lines', 'foreign_key',
    (SELECT count(*) FROM shop_rental_lines WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM shop_rentals))
    + (SELECT count(*) FROM shop_rental_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products))
)
SELECT table_name, kind, CAST(violations AS BIGINT) AS violations FROM parts WHERE violations > 0
