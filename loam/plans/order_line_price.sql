-- Each order line priced from its own product.
SELECT l.*, CAST(p.price * l.quantity AS DECIMAL(10,2)) AS price
FROM shop_order_lines l LEFT JOIN shop_products p ON p.product_id = l.product_id
