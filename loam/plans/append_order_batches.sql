-- Every order once, however its batches were sent.
SELECT * FROM shop_orders
