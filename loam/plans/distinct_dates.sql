-- Each distinct order date and rental start date with calendar parts.
SELECT date, CAST(day(date) AS INT) AS day, CAST(month(date) AS INT) AS month,
       CAST(quarter(date) AS INT) AS quarter, CAST(year(date) AS INT) AS year
FROM (SELECT order_date AS date FROM shop_orders UNION SELECT rental_date FROM shop_rentals)
