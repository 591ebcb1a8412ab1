-- Per date: order totals against the totals of the loaded sales facts.
{{star_schema}}
, f AS (SELECT date, sum(total_price) AS fact_total FROM sales GROUP BY date)
, o AS (
  SELECT o.order_date AS date, sum(t.total) AS order_total
  FROM shop_orders o JOIN (
    SELECT l.order_id, CAST(sum(p.price * l.quantity) AS DECIMAL(10,2)) AS total
    FROM shop_order_lines l JOIN shop_products p ON p.product_id = l.product_id
    GROUP BY l.order_id) t ON t.order_id = o.order_id
  GROUP BY o.order_date)
SELECT coalesce(o.date, f.date) AS date,
       CAST(coalesce(o.order_total, 0) AS DECIMAL(20,2)) AS order_total,
       CAST(coalesce(f.fact_total, 0) AS DECIMAL(20,2)) AS fact_total,
       CAST(coalesce(o.order_total, 0) - coalesce(f.fact_total, 0) AS DECIMAL(20,2)) AS difference
FROM o FULL JOIN f ON o.date = f.date
