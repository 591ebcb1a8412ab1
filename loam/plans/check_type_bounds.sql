-- Strings longer than their declared limit, in characters.
WITH cells AS (
  SELECT 'shop_customers' AS table_name, customer_id AS row_id, 'first_name' AS column_name, first_name AS v, 255 AS lim FROM shop_customers
  UNION ALL SELECT 'shop_customers', customer_id, 'last_name', last_name, 255 FROM shop_customers
  UNION ALL SELECT 'shop_customers', customer_id, 'email', email, 60 FROM shop_customers
  UNION ALL SELECT 'shop_customers', customer_id, 'phone_number', phone_number, 20 FROM shop_customers
  UNION ALL SELECT 'shop_customers', customer_id, 'address', address, 255 FROM shop_customers
  UNION ALL SELECT 'shop_customers', customer_id, 'postal_code', postal_code, 15 FROM shop_customers
  UNION ALL SELECT 'shop_suppliers', supplier_id, 'contact_phone', contact_phone, 20 FROM shop_suppliers
  UNION ALL SELECT 'shop_suppliers', supplier_id, 'contact_email', contact_email, 60 FROM shop_suppliers
  UNION ALL SELECT 'shop_suppliers', supplier_id, 'address', address, 255 FROM shop_suppliers
  UNION ALL SELECT 'shop_suppliers', supplier_id, 'city', city, 80 FROM shop_suppliers
  UNION ALL SELECT 'shop_suppliers', supplier_id, 'country', country, 60 FROM shop_suppliers
  UNION ALL SELECT 'shop_categories', category_id, 'category_name', category_name, 60 FROM shop_categories
)
SELECT table_name, row_id, column_name, CAST(length(v) AS INT) AS length FROM cells WHERE length(v) > lim
