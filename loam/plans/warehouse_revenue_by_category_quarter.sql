-- Revenue, units and facts per category and quarter from the star schema.
{{star_schema}}
SELECT dc.category_name, CAST(year(s.date) AS INT) AS year, CAST(quarter(s.date) AS INT) AS quarter,
       CAST(sum(s.total_price) AS DECIMAL(20,2)) AS revenue, CAST(sum(s.quantity) AS BIGINT) AS units,
       CAST(count(*) AS BIGINT) AS facts
FROM sales s LEFT JOIN dim_category dc ON dc.category_key = s.category_key
GROUP BY 1, 2, 3
