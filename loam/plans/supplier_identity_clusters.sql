-- Supplier records grouped by shared contact email (trimmed, any case) or phone digits (7 or more).
WITH RECURSIVE nodes AS (
  SELECT supplier_id AS node_id, lower(trim(contact_email, E' \t\n\r')) AS e,
         CASE WHEN length(regexp_replace(contact_phone, '[^0-9]', '', 'g')) >= 7
              THEN regexp_replace(contact_phone, '[^0-9]', '', 'g') END AS p
  FROM shop_suppliers
), edges AS (
  SELECT a.node_id AS src, b.node_id AS dst FROM nodes a JOIN nodes b ON a.e = b.e AND a.e <> ''
  UNION SELECT a.node_id, b.node_id FROM nodes a JOIN nodes b ON a.p = b.p
  UNION SELECT node_id, node_id FROM nodes
), reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
), comp AS (
  SELECT src AS node_id, min(dst) AS cluster_id FROM reach GROUP BY src
)
SELECT node_id AS supplier_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
