-- Sales facts after a run over rows extracted before 2020 and a run over all rows.
{{star_schema}}
, run1 AS (SELECT * FROM sales WHERE extracted_at < TIMESTAMP '2020-01-01 00:00:00')
, seen AS (SELECT DISTINCT customer_email, product_name, date FROM run1)
SELECT customer_email, product_name, date, quantity, total_price FROM run1
UNION ALL
SELECT customer_email, product_name, date, quantity, total_price FROM sales s
WHERE NOT EXISTS (SELECT 1 FROM seen k WHERE k.customer_email = s.customer_email
                  AND k.product_name = s.product_name AND k.date = s.date)
