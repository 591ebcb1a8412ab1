-- Child rows whose non-NULL reference names no parent row.
SELECT 'shop_products' AS table_name, product_id AS row_id, 'category_id' AS column_name, category_id AS missing_id
FROM shop_products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM shop_categories)
UNION ALL SELECT 'shop_products', product_id, 'supplier_id', supplier_id
FROM shop_products WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM shop_suppliers)
UNION ALL SELECT 'shop_orders', order_id, 'customer_id', customer_id
FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
UNION ALL SELECT 'shop_order_lines', order_detail_id, 'order_id', order_id
FROM shop_order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL SELECT 'shop_order_lines', order_detail_id, 'product_id', product_id
FROM shop_order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products)
UNION ALL SELECT 'shop_rentals', rental_id, 'customer_id', customer_id
FROM shop_rentals WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
UNION ALL SELECT 'shop_rental_lines', rental_detail_id, 'rental_id', rental_id
FROM shop_rental_lines WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM shop_rentals)
UNION ALL SELECT 'shop_rental_lines', rental_detail_id, 'product_id', product_id
FROM shop_rental_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products)
