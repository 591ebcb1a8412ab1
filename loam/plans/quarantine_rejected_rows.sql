-- Every raw row a cleansing rule rejects, with the first rule that rejects it.
WITH c AS (
  SELECT 'shop_customers' AS table_name, customer_id AS row_id,
    CASE WHEN NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN 'R1'
         WHEN birth_date < DATE '1945-01-01' THEN 'R9' END AS rule FROM shop_customers
  UNION ALL
  SELECT 'shop_suppliers', supplier_id,
    CASE WHEN NOT regexp_full_match(contact_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN 'R2' END
  FROM shop_suppliers
  UNION ALL
  SELECT 'shop_products', product_id,
    CASE WHEN price <= 0 THEN 'R3' WHEN available_quantity < 0 THEN 'R4' END FROM shop_products
  UNION ALL
  SELECT 'shop_rental_lines', rental_detail_id, CASE WHEN quantity <= 0 THEN 'R5' END FROM shop_rental_lines
  UNION ALL
  SELECT 'shop_order_lines', order_detail_id, CASE WHEN quantity <= 0 THEN 'R6' END FROM shop_order_lines
  UNION ALL
  SELECT 'shop_rentals', rental_id,
    CASE WHEN rental_date < DATE '2011-01-01' OR return_date < DATE '2011-01-01' THEN 'R7'
         WHEN NOT coalesce(rental_date < return_date, false) THEN 'R10' END FROM shop_rentals
  UNION ALL
  SELECT 'shop_orders', order_id, CASE WHEN order_date < DATE '2011-01-01' THEN 'R8' END FROM shop_orders
)
SELECT table_name, row_id, rule FROM c WHERE rule IS NOT NULL
