-- Values repeated in columns that must be unique.
WITH cells AS (
  SELECT 'shop_suppliers' AS table_name, 'contact_phone' AS column_name, contact_phone AS value FROM shop_suppliers
  UNION ALL SELECT 'shop_suppliers', 'contact_email', contact_email FROM shop_suppliers
  UNION ALL SELECT 'shop_products', 'product_name', product_name FROM shop_products
  UNION ALL SELECT 'shop_categories', 'category_name', category_name FROM shop_categories
)
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS occurrences
FROM cells WHERE value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
