-- Sales facts with the year they are partitioned by.
{{star_schema}}
SELECT CAST(year(date) AS INT) AS year, customer_email, product_name, date, quantity, total_price FROM sales
