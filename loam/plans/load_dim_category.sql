-- One row per exact category name, keyed in order of its smallest category_id.
SELECT row_number() OVER (ORDER BY min(category_id)) AS category_key, category_name
FROM shop_categories GROUP BY category_name
