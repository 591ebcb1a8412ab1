-- Whether each rental starts strictly before it is returned.
SELECT rental_id, coalesce(rental_date < return_date, false) AS is_valid FROM shop_rentals
