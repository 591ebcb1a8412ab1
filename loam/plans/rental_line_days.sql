-- Each rental line with the days its rental ran.
SELECT l.*, CAST(date_diff('day', r.rental_date, r.return_date) AS INT) AS days_rented
FROM shop_rental_lines l LEFT JOIN shop_rentals r ON r.rental_id = l.rental_id
