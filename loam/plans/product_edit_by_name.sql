-- The two versions of 'Lavender seed packet #1' after its edit of 2024-06-30 (the edit changes its price).
SELECT product_id, product_name, category_id, price, available_quantity,
       TIMESTAMP '2023-12-31 00:00:00' AS start_date, TIMESTAMP '2024-06-30 00:00:00' AS end_date,
       false AS current_flag
FROM shop_products WHERE product_name = 'Lavender seed packet #1'
UNION ALL
SELECT product_id, product_name, (SELECT category_id FROM shop_categories WHERE category_name = 'seeds'),
       CAST(4.99 AS DECIMAL(10,2)), 100, TIMESTAMP '2024-06-30 00:00:00', TIMESTAMP '9999-12-31 00:00:00', true
FROM shop_products WHERE product_name = 'Lavender seed packet #1'
