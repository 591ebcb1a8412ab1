-- Revenue by the customer's age band on the day of each sale.
WITH sale AS (
  SELECT o.customer_id, o.order_date AS date, p.price * l.quantity AS amount
  FROM shop_order_lines l
  JOIN shop_orders o ON o.order_id = l.order_id
  JOIN shop_products p ON p.product_id = l.product_id
  WHERE l.quantity > 0 AND p.price > 0
), aged AS (
  SELECT s.*, year(s.date) - year(c.birth_date)
           - CASE WHEN month(s.date) < month(c.birth_date)
                    OR (month(s.date) = month(c.birth_date) AND day(s.date) < day(c.birth_date))
                  THEN 1 ELSE 0 END AS age
  FROM sale s LEFT JOIN shop_customers c ON c.customer_id = s.customer_id
), banded AS (
  SELECT *, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN 'under 25'
                 WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
                 WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band
  FROM aged
)
SELECT age_band, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue,
       CAST(count(DISTINCT CASE WHEN age_band <> 'unknown' THEN customer_id END) AS BIGINT) AS customers
FROM banded GROUP BY age_band
