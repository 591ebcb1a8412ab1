-- Rental lines with a positive quantity.
SELECT * FROM shop_rental_lines WHERE (quantity <= 0) IS NOT TRUE
