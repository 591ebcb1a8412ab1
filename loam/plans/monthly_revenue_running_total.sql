-- Monthly revenue with a running total inside each year.
WITH sale AS (
  SELECT o.order_date AS date, p.price * l.quantity AS amount
  FROM shop_order_lines l
  JOIN shop_orders o ON o.order_id = l.order_id
  JOIN shop_products p ON p.product_id = l.product_id
  WHERE l.quantity > 0 AND p.price > 0
), monthly AS (
  SELECT CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
         CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
  FROM sale GROUP BY 1, 2
)
SELECT year, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS ytd_revenue
FROM monthly
