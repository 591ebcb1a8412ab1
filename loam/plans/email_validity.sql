-- Whether each customer and supplier email is well formed.
SELECT 'customer' AS source, customer_id AS row_id, email,
       coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false) AS is_valid
FROM shop_customers
UNION ALL
SELECT 'supplier', supplier_id, contact_email,
       coalesce(regexp_full_match(contact_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false)
FROM shop_suppliers
