-- The catalogue's first versions with the change feed applied; catalogue versions are
-- numbered by product, opened versions after them by product and start.
{{product_history}}
, n AS (SELECT count(*) AS n FROM shop_products)
SELECT CASE WHEN start_date = TIMESTAMP '2023-12-31 00:00:00'
            THEN row_number() OVER (PARTITION BY start_date = TIMESTAMP '2023-12-31 00:00:00'
                                    ORDER BY product_id, start_date)
            ELSE (SELECT n FROM n) + row_number() OVER (
                   PARTITION BY start_date = TIMESTAMP '2023-12-31 00:00:00'
                   ORDER BY product_id, start_date) END AS product_history_id,
       product_id, product_name, category_id, supplier_id, price, available_quantity, description,
       start_date, end_date, current_flag
FROM history
