-- Products priced above zero (a NULL test keeps the row).
SELECT * FROM shop_products WHERE (price <= 0) IS NOT TRUE
