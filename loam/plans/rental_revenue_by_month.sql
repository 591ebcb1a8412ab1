-- Rental revenue, distinct rentals and line-days by month of rental start.
WITH counted AS (
  SELECT l.rental_id, l.quantity, r.rental_date, date_diff('day', r.rental_date, r.return_date) AS days,
         p.price * l.quantity * date_diff('day', r.rental_date, r.return_date) AS amount
  FROM shop_rental_lines l
  JOIN shop_rentals r ON r.rental_id = l.rental_id
  JOIN shop_products p ON p.product_id = l.product_id
  WHERE l.quantity > 0 AND p.price > 0 AND r.rental_date < r.return_date
)
SELECT CAST(year(rental_date) AS INT) AS year, CAST(month(rental_date) AS INT) AS month,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(count(DISTINCT rental_id) AS BIGINT) AS rentals,
       CAST(sum(quantity * days) AS BIGINT) AS line_days
FROM counted GROUP BY 1, 2
