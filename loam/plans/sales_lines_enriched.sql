-- Order lines joined to their order, customer and product.
SELECT l.order_detail_id, o.order_id, o.order_date, c.customer_id, c.email, p.product_id,
       p.product_name, l.quantity, p.price AS unit_price,
       CAST(p.price * l.quantity AS DECIMAL(10,2)) AS amount
FROM shop_order_lines l
JOIN shop_orders o ON o.order_id = l.order_id
JOIN shop_customers c ON c.customer_id = o.customer_id
JOIN shop_products p ON p.product_id = l.product_id
