-- Signed days from rental start to return.
SELECT rental_id, CAST(date_diff('day', rental_date, return_date) AS INT) AS days FROM shop_rentals
