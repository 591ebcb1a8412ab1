-- Each rental line priced as rate x quantity x days.
SELECT l.*, CAST(date_diff('day', r.rental_date, r.return_date) AS INT) AS days_rented,
       CAST(p.price * l.quantity * date_diff('day', r.rental_date, r.return_date) AS DECIMAL(10,2)) AS price
FROM shop_rental_lines l
LEFT JOIN shop_rentals r ON r.rental_id = l.rental_id
LEFT JOIN shop_products p ON p.product_id = l.product_id
