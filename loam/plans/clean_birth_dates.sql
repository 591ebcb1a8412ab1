-- Customers born on or after 1945-01-01; unknown birth dates stay.
SELECT * FROM shop_customers WHERE (birth_date < DATE '1945-01-01') IS NOT TRUE
