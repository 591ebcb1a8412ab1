-- Columns that may refer to a key of another table, compared pair by pair.
WITH cells AS (
  SELECT 'shop_categories' AS table_name, unnest(['category_id']) AS column_name,
         unnest([category_id]) AS value FROM (SELECT DISTINCT * FROM shop_categories)
  UNION ALL SELECT 'shop_suppliers' AS table_name, unnest(['supplier_id']) AS column_name,
         unnest([supplier_id]) AS value FROM (SELECT DISTINCT * FROM shop_suppliers)
  UNION ALL SELECT 'shop_customers' AS table_name, unnest(['customer_id']) AS column_name,
         unnest([customer_id]) AS value FROM (SELECT DISTINCT * FROM shop_customers)
  UNION ALL SELECT 'shop_products' AS table_name, unnest(['product_id', 'category_id', 'supplier_id']) AS column_name,
         unnest([product_id, category_id, supplier_id]) AS value FROM (SELECT DISTINCT * FROM shop_products)
  UNION ALL SELECT 'shop_orders' AS table_name, unnest(['order_id', 'customer_id']) AS column_name,
         unnest([order_id, customer_id]) AS value FROM (SELECT DISTINCT * FROM shop_orders)
  UNION ALL SELECT 'shop_order_lines' AS table_name, unnest(['order_detail_id', 'order_id', 'product_id']) AS column_name,
         unnest([order_detail_id, order_id, product_id]) AS value FROM (SELECT DISTINCT * FROM shop_order_lines)
  UNION ALL SELECT 'shop_rentals' AS table_name, unnest(['rental_id', 'customer_id']) AS column_name,
         unnest([rental_id, customer_id]) AS value FROM (SELECT DISTINCT * FROM shop_rentals)
  UNION ALL SELECT 'shop_rental_lines' AS table_name, unnest(['rental_detail_id', 'rental_id', 'product_id']) AS column_name,
         unnest([rental_detail_id, rental_id, product_id]) AS value FROM (SELECT DISTINCT * FROM shop_rental_lines)
  UNION ALL SELECT 'shop_product_changes' AS table_name, unnest(['change_id', 'product_id', 'category_id', 'supplier_id']) AS column_name,
         unnest([change_id, product_id, category_id, supplier_id]) AS value FROM (SELECT DISTINCT * FROM shop_product_changes)
), columns AS (
  SELECT table_name, column_name, count(value) AS value_count, count(DISTINCT value) AS different,
         count(*) = count(DISTINCT value) AS is_key
  FROM cells GROUP BY table_name, column_name
), pairs AS (
  SELECT u.table_name, u.column_name, k.table_name AS key_table, k.column_name AS key_column,
         count(*) AS found, count(DISTINCT value) AS used
  FROM cells u JOIN cells k USING (value)
  JOIN columns uc ON uc.table_name = u.table_name AND uc.column_name = u.column_name AND NOT uc.is_key
  JOIN columns kc ON kc.table_name = k.table_name AND kc.column_name = k.column_name AND kc.is_key
  WHERE u.table_name <> k.table_name GROUP BY ALL
)
SELECT table_name, column_name, key_table, key_column, value_count, value_count - found AS dangling,
       used / k.different AS used_share,
       dense_rank() OVER (PARTITION BY table_name, column_name ORDER BY used / k.different DESC)::INT AS likelihood_rank
FROM pairs JOIN columns USING (table_name, column_name)
JOIN (SELECT table_name AS key_table, column_name AS key_column, different FROM columns) k USING (key_table, key_column)
WHERE found >= 0.95 * value_count
