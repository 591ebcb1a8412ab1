-- Rows each warehouse table gains from the cleansed feeds in an empty warehouse.
-- Kept suppliers share no contact (ingest drops repeats), so every kept supplier
-- enters the dimension.
{{loaded_facts}}
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM dc) AS rows_added
UNION ALL SELECT 'dim_supplier', (SELECT count(*) FROM s)
UNION ALL SELECT 'dim_category', (SELECT count(DISTINCT category_name) FROM shop_categories)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dp)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM (SELECT order_date FROM o UNION SELECT rental_date FROM r))
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM facts WHERE fact = 'fact_sales')
UNION ALL SELECT 'fact_rental', (SELECT count(*) FROM facts WHERE fact = 'fact_rental')
