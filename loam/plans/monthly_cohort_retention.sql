-- Active customers per first-purchase cohort and months since it.
WITH sale AS (
  SELECT o.customer_id, o.order_date AS date
  FROM shop_order_lines l
  JOIN shop_orders o ON o.order_id = l.order_id
  JOIN shop_products p ON p.product_id = l.product_id
  WHERE l.quantity > 0 AND p.price > 0 AND o.customer_id IN (SELECT customer_id FROM shop_customers)
), active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', date) AS DATE) AS month FROM sale
), first AS (
  SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1
)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INT) AS months_since,
       CAST(count(*) AS BIGINT) AS active_customers, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       count(*) / s.cohort_size AS retention
FROM active a JOIN first f USING (customer_id) JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, months_since, s.cohort_size
