-- The catalogue with history columns (history keys numbered by product).
SELECT row_number() OVER (ORDER BY product_id) AS product_history_id, *,
       TIMESTAMP '2023-12-31 00:00:00' AS start_date, TIMESTAMP '9999-12-31 00:00:00' AS end_date,
       true AS current_flag
FROM shop_products
