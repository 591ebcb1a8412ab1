-- Products in the product dimension's shape, nothing filtered.
SELECT product_id, product_name, category_id, supplier_id, price, available_quantity, description,
       CAST(NULL AS TIMESTAMP) AS start_date, CAST(NULL AS TIMESTAMP) AS end_date, true AS current_flag
FROM shop_products
