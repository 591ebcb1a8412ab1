-- Product pairs bought together in at least five orders.
WITH baskets AS (
  SELECT DISTINCT o.order_id, p.product_id
  FROM shop_order_lines l
  JOIN shop_orders o ON o.order_id = l.order_id
  JOIN shop_products p ON p.product_id = l.product_id
  WHERE l.quantity > 0 AND p.price > 0
)
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(*) AS BIGINT) AS orders
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 5
