-- First product versions linked to category and supplier dimension keys.
{{star_schema}}
SELECT product_history_id, dim_product_id AS product_id, product_name, category_key AS category_id,
       supplier_key AS supplier_id, price, available_quantity, description,
       TIMESTAMP '2023-12-31 00:00:00' AS start_date, TIMESTAMP '9999-12-31 00:00:00' AS end_date,
       true AS current_flag
FROM dim_product
