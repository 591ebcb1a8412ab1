-- Sales facts of a first load, keyed in line order.
{{star_schema}}
SELECT sales_id, customer_email, product_name, date, quantity, total_price FROM sales
