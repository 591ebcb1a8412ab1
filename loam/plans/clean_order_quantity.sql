-- Order lines with a positive quantity.
SELECT * FROM shop_order_lines WHERE (quantity <= 0) IS NOT TRUE
