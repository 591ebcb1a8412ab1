-- Recency, frequency and monetary quintile scores per customer.
WITH sale AS (
  SELECT o.order_id, o.customer_id, o.order_date AS date, p.price * l.quantity AS amount
  FROM shop_order_lines l
  JOIN shop_orders o ON o.order_id = l.order_id
  JOIN shop_products p ON p.product_id = l.product_id
  WHERE l.quantity > 0 AND p.price > 0
), m AS (
  SELECT customer_id, CAST(date_diff('day', max(date), DATE '2025-01-01') AS INT) AS recency_days,
         CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
         CAST(sum(amount) AS DECIMAL(20,2)) AS monetary
  FROM sale WHERE customer_id IN (SELECT customer_id FROM shop_customers)
  GROUP BY customer_id
), n AS (SELECT count(*) AS n FROM m)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / n) AS INT) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / n) AS INT) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / n) AS INT) AS m_score
FROM m, n
