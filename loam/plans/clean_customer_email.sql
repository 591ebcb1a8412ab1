-- Customers whose email is well formed.
SELECT * FROM shop_customers WHERE regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') IS NOT FALSE
