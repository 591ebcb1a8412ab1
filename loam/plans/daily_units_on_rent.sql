-- Units of each product out on rent on each day.
WITH counted AS (
  SELECT l.product_id, l.quantity, r.rental_date, r.return_date
  FROM shop_rental_lines l
  JOIN shop_rentals r ON r.rental_id = l.rental_id
  JOIN shop_products p ON p.product_id = l.product_id
  WHERE l.quantity > 0 AND p.price > 0 AND r.rental_date < r.return_date
), days AS (
  SELECT CAST(d AS DATE) AS day, product_id, quantity
  FROM counted, LATERAL unnest(generate_series(rental_date, return_date - INTERVAL 1 DAY, INTERVAL 1 DAY)) t(d)
)
SELECT day, product_id, CAST(sum(quantity) AS BIGINT) AS units FROM days GROUP BY 1, 2
