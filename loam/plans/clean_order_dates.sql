-- Orders dated on or after 2011-01-01.
SELECT * FROM shop_orders WHERE (order_date < DATE '2011-01-01') IS NOT TRUE
