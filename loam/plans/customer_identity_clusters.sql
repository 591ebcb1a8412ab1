-- Customer records grouped by shared email (trimmed, any case) or phone digits (7 or more).
WITH RECURSIVE nodes AS (
  SELECT customer_id, lower(trim(email, E' \t\n\r')) AS e,
         CASE WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 7
              THEN regexp_replace(phone_number, '[^0-9]', '', 'g') END AS p
  FROM shop_customers
), edges AS (
  SELECT a.customer_id AS src, b.customer_id AS dst FROM nodes a JOIN nodes b ON a.e = b.e AND a.e <> ''
  UNION SELECT a.customer_id, b.customer_id FROM nodes a JOIN nodes b ON a.p = b.p
  UNION SELECT customer_id, customer_id FROM nodes
), reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
), comp AS (
  SELECT src AS customer_id, min(dst) AS cluster_id FROM reach GROUP BY src
)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
