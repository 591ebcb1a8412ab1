-- Required customer and product cells that are NULL.
SELECT 'shop_customers' AS table_name, customer_id AS row_id, column_name
FROM (UNPIVOT (SELECT customer_id,
        CAST(first_name IS NULL AS INT) AS first_name, CAST(last_name IS NULL AS INT) AS last_name,
        CAST(email IS NULL AS INT) AS email, CAST(phone_number IS NULL AS INT) AS phone_number,
        CAST(birth_date IS NULL AS INT) AS birth_date, CAST(address IS NULL AS INT) AS address
      FROM shop_customers) ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME column_name VALUE missing)
WHERE missing = 1
UNION ALL
SELECT 'shop_products', product_id, column_name
FROM (UNPIVOT (SELECT product_id, CAST(product_name IS NULL AS INT) AS product_name,
        CAST(price IS NULL AS INT) AS price, CAST(available_quantity IS NULL AS INT) AS available_quantity
      FROM shop_products) ON COLUMNS(* EXCLUDE (product_id)) INTO NAME column_name VALUE missing)
WHERE missing = 1
