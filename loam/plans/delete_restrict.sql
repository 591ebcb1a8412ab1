-- Cleansed-away parents still referenced by children.
WITH dc AS (
  SELECT customer_id FROM shop_customers
  WHERE NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
     OR birth_date < DATE '1945-01-01'
), dp AS (
  SELECT product_id FROM shop_products WHERE price <= 0 OR available_quantity < 0
)
SELECT 'shop_customers' AS parent_table, o.customer_id AS parent_id, 'shop_orders' AS child_table, CAST(count(*) AS BIGINT) AS children
FROM shop_orders o JOIN dc ON dc.customer_id = o.customer_id GROUP BY 1, 2, 3
UNION ALL
SELECT 'shop_customers', r.customer_id, 'shop_rentals', count(*) FROM shop_rentals r JOIN dc ON dc.customer_id = r.customer_id GROUP BY 1, 2, 3
UNION ALL
SELECT 'shop_products', l.product_id, 'shop_order_lines', count(*) FROM shop_order_lines l JOIN dp ON dp.product_id = l.product_id GROUP BY 1, 2, 3
UNION ALL
SELECT 'shop_products', l.product_id, 'shop_rental_lines', count(*) FROM shop_rental_lines l JOIN dp ON dp.product_id = l.product_id GROUP BY 1, 2, 3
