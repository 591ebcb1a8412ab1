-- Column and row counts of the nine feeds.
SELECT 'shop_customers' AS table_name, 8 AS columns, CAST(count(*) AS BIGINT) AS row_count FROM shop_customers
UNION ALL SELECT 'shop_suppliers', 7, count(*) FROM shop_suppliers
UNION ALL SELECT 'shop_categories', 2, count(*) FROM shop_categories
UNION ALL SELECT 'shop_products', 7, count(*) FROM shop_products
UNION ALL SELECT 'shop_orders', 4, count(*) FROM shop_orders
UNION ALL SELECT 'shop_order_lines', 4, count(*) FROM shop_order_lines
UNION ALL SELECT 'shop_rentals', 5, count(*) FROM shop_rentals
UNION ALL SELECT 'shop_rental_lines', 4, count(*) FROM shop_rental_lines
UNION ALL SELECT 'shop_product_changes', 9, count(*) FROM shop_product_changes
