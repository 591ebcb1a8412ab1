-- Rental revenue, line-days and facts per category and month from the star schema.
{{star_schema}}
SELECT dc.category_name, CAST(year(r.date) AS INT) AS year, CAST(month(r.date) AS INT) AS month,
       CAST(sum(r.total_price) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(CAST(r.quantity AS BIGINT) * r.days_rented) AS BIGINT) AS line_days,
       CAST(count(*) AS BIGINT) AS facts
FROM rentals r LEFT JOIN dim_category dc ON dc.category_key = r.category_key
GROUP BY 1, 2, 3
