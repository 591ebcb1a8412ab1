-- Rental facts of a first load, keyed in line order.
{{star_schema}}
SELECT rental_fact_id, customer_email, product_name, date, quantity, days_rented, total_price FROM rentals
