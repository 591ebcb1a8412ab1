-- The ten products with most sales revenue in each year.
WITH sale AS (
  SELECT o.order_date AS date, p.product_id, p.price * l.quantity AS amount
  FROM shop_order_lines l
  JOIN shop_orders o ON o.order_id = l.order_id
  JOIN shop_products p ON p.product_id = l.product_id
  WHERE l.quantity > 0 AND p.price > 0
), per_year AS (
  SELECT CAST(year(date) AS INT) AS year, product_id, sum(amount) AS revenue FROM sale GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, product_id) AS rank FROM per_year
)
SELECT r.year, CAST(r.rank AS INT) AS rank, r.product_id, p.product_name,
       CAST(r.revenue AS DECIMAL(20,2)) AS revenue
FROM ranked r JOIN shop_products p ON p.product_id = r.product_id
WHERE r.rank <= 10
