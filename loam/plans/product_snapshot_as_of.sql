-- Every product's version valid at 2024-07-01 00:00:00.
{{product_history}}
SELECT product_id, product_name, category_id, supplier_id, price, available_quantity, description, start_date
FROM history WHERE start_date <= TIMESTAMP '2024-07-01 00:00:00' AND TIMESTAMP '2024-07-01 00:00:00' < end_date
