-- Initial product versions closed by the change feed, with their own values.
{{product_history}}
SELECT product_id, product_name, category_id, supplier_id, price, available_quantity, description,
       start_date, end_date, current_flag
FROM history WHERE NOT current_flag AND start_date = TIMESTAMP '2023-12-31 00:00:00'
