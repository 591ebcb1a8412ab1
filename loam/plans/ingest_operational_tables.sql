-- Rows read and kept per feed after cleansing rules, duplicate supplier contacts and missing parents.
WITH {{operational_tables}}
SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers) AS rows_read, (SELECT count(*) FROM c) AS rows_kept
UNION ALL SELECT 'shop_suppliers', (SELECT count(*) FROM shop_suppliers), (SELECT count(*) FROM s)
UNION ALL SELECT 'shop_categories', (SELECT count(*) FROM shop_categories), (SELECT count(*) FROM shop_categories)
UNION ALL SELECT 'shop_products', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM p)
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM o)
UNION ALL SELECT 'shop_order_lines', (SELECT count(*) FROM shop_order_lines), (SELECT count(*) FROM ol)
UNION ALL SELECT 'shop_rentals', (SELECT count(*) FROM shop_rentals), (SELECT count(*) FROM r)
UNION ALL SELECT 'shop_rental_lines', (SELECT count(*) FROM shop_rental_lines), (SELECT count(*) FROM rl)
