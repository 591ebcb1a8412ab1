-- Dense keys from 1 in order_detail_id order.
SELECT order_detail_id, row_number() OVER (ORDER BY order_detail_id) AS new_key FROM shop_order_lines
