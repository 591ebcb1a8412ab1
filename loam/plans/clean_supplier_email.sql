-- Suppliers whose contact email is well formed.
SELECT * FROM shop_suppliers
WHERE regexp_full_match(contact_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') IS NOT FALSE
