-- The history after each change that arrived, computed anew each time; equal versions of
-- arrivals that follow each other are one row.
WITH feed AS (
  SELECT DISTINCT * FROM shop_product_changes
  WHERE product_id IN (SELECT product_id FROM shop_products) AND changed_at > TIMESTAMP '2023-12-31 00:00:00'
), arrivals AS (
  SELECT *, lead(known) OVER (PARTITION BY product_id ORDER BY n) AS next_known
  FROM (SELECT product_id, change_id AS known, row_number() OVER (PARTITION BY product_id ORDER BY change_id) AS n
        FROM feed UNION ALL SELECT product_id, NULL, 0 FROM shop_products)
), images AS (
  SELECT a.product_id, a.n, a.known, a.next_known, TIMESTAMP '2023-12-31 00:00:00' AS ts,
         struct_pack(product_name, category_id, supplier_id, price, available_quantity, description) AS image
  FROM arrivals a JOIN shop_products p ON p.product_id = a.product_id
  UNION ALL
  SELECT a.product_id, a.n, a.known, a.next_known, changed_at,
         struct_pack(product_name, category_id, supplier_id, price, available_quantity, description)
  FROM arrivals a JOIN feed f ON f.product_id = a.product_id AND f.change_id <= a.known
  QUALIFY row_number() OVER (PARTITION BY a.product_id, a.n, changed_at ORDER BY change_id DESC) = 1
), kept AS (
  SELECT *, lag(image) OVER (PARTITION BY product_id, n ORDER BY ts) AS before FROM images
  QUALIFY before IS NULL OR before IS DISTINCT FROM image
), versions AS (
  SELECT *, coalesce(lead(ts) OVER (PARTITION BY product_id, n ORDER BY ts), TIMESTAMP '9999-12-31 00:00:00') AS till
  FROM kept
), islands AS (
  SELECT *, n - row_number() OVER (PARTITION BY product_id, ts, till, image ORDER BY n) AS island FROM versions
), spans AS (
  SELECT product_id, image, ts, till, min(n) AS n, arg_min_null(known, n) AS recorded_from,
         arg_max_null(next_known, n) AS recorded_to
  FROM islands GROUP BY product_id, image, ts, till, island
)
SELECT product_id, image.product_name, image.category_id, image.supplier_id, image.price, image.available_quantity,
       image.description, ts AS start_date, till AS end_date, recorded_from, recorded_to,
       row_number() OVER (PARTITION BY product_id, ts ORDER BY n) AS revision
FROM spans
