-- Each product's price as maximal intervals of one price.
{{product_history}}
, islands AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY start_date) AS prev_price FROM history
), starts AS (
  SELECT * FROM islands WHERE prev_price IS NULL OR prev_price <> price
)
SELECT product_id, price, start_date AS valid_from,
       coalesce(lead(start_date) OVER (PARTITION BY product_id ORDER BY start_date), TIMESTAMP '9999-12-31 00:00:00') AS valid_to
FROM starts
