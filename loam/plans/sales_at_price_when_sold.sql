-- Each sale at its product's price at that day's midnight, beside today's catalogue price.
{{product_history}}
SELECT l.order_detail_id, l.product_id, o.order_date AS date, l.quantity,
       coalesce(h.price, p.price) AS price_when_sold,
       CAST(l.quantity * coalesce(h.price, p.price) AS DECIMAL(20,2)) AS amount_when_sold,
       CAST(l.quantity * p.price AS DECIMAL(20,2)) AS amount_loaded,
       CAST(l.quantity * (coalesce(h.price, p.price) - p.price) AS DECIMAL(20,2)) AS difference
FROM shop_order_lines l
JOIN shop_orders o ON o.order_id = l.order_id
JOIN shop_products p ON p.product_id = l.product_id AND p.price > 0
LEFT JOIN history h ON h.product_id = l.product_id AND h.start_date <= o.order_date
                   AND o.order_date < h.end_date
WHERE l.quantity > 0
