-- Revenue by month with quarter, year and grand-total subtotals.
WITH sale AS (
  SELECT CAST(year(o.order_date) AS INT) AS year, CAST(quarter(o.order_date) AS INT) AS quarter,
         CAST(month(o.order_date) AS INT) AS month, p.price * l.quantity AS amount
  FROM shop_order_lines l
  JOIN shop_orders o ON o.order_id = l.order_id
  JOIN shop_products p ON p.product_id = l.product_id
  WHERE l.quantity > 0 AND p.price > 0
)
SELECT year, quarter, month,
       CAST(CASE grouping(year, quarter, month) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INT) AS level,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM sale GROUP BY ROLLUP (year, quarter, month)
