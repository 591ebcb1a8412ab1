-- Versions of each loaded product with the sales facts dated inside their interval.
{{star_schema}}
, versions AS (
{{product_history}}
SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY start_date) AS version FROM history
), line_facts AS (
  SELECT s.*, l.product_id FROM sales s JOIN shop_order_lines l USING (order_detail_id)
)
SELECT v.product_id, CAST(v.version AS INT) AS version, v.product_name, v.price, v.start_date,
       v.end_date, v.current_flag, count(f.order_detail_id) AS facts,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(f.total_price), 0) AS DECIMAL(20,2)) AS revenue
FROM versions v
JOIN shop_products p ON p.product_id = v.product_id
LEFT JOIN line_facts f ON f.product_id = v.product_id AND v.start_date <= f.date
                      AND f.date < v.end_date
WHERE p.product_name IN (SELECT product_name FROM dim_product)
GROUP BY ALL
