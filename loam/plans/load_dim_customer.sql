-- One customer per email (smallest customer_id, birth date known), keyed in customer_id order.
WITH first AS (
  SELECT * FROM shop_customers WHERE birth_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY customer_id) = 1
)
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, first_name, last_name, email,
       phone_number, birth_date, address, postal_code
FROM first
