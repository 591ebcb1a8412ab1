-- Each rental with the sum of its priced lines; NULL without any.
SELECT r.*, CAST(t.total AS DECIMAL(10,2)) AS total_price
FROM shop_rentals r LEFT JOIN (
  SELECT l.rental_id, sum(p.price * l.quantity * date_diff('day', x.rental_date, x.return_date)) AS total
  FROM shop_rental_lines l
  JOIN shop_products p ON p.product_id = l.product_id
  JOIN shop_rentals x ON x.rental_id = l.rental_id
  GROUP BY l.rental_id) t ON t.rental_id = r.rental_id
