-- The change feed with re-delivered messages removed.
SELECT DISTINCT * FROM shop_product_changes
