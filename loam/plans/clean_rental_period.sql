-- Rentals returned strictly after they start.
SELECT * FROM shop_rentals WHERE coalesce(rental_date < return_date, false)
