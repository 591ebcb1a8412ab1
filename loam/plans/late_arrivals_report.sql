-- Orders and rentals that reached the feed more than seven days after they happened.
WITH events AS (
  SELECT 'order' AS source, order_id AS row_id, order_date AS event_date, extracted_at FROM shop_orders
  UNION ALL
  SELECT 'rental', rental_id, greatest(rental_date, return_date), extracted_at FROM shop_rentals
)
SELECT source, row_id, event_date, extracted_at,
       CAST(floor(epoch(extracted_at - CAST(event_date AS TIMESTAMP)) / 86400) AS INT) AS lag_days
FROM events
WHERE floor(epoch(extracted_at - CAST(event_date AS TIMESTAMP)) / 86400) > 7
