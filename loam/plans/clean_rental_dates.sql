-- Rental lines surviving the removal of rentals dated before 2011-01-01.
SELECT * FROM shop_rental_lines
WHERE rental_id IS NULL OR rental_id NOT IN (
  SELECT rental_id FROM shop_rentals
  WHERE rental_date < DATE '2011-01-01' OR return_date < DATE '2011-01-01')
