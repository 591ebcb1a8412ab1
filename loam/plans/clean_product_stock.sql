-- Products whose stock is not negative.
SELECT * FROM shop_products WHERE (available_quantity < 0) IS NOT TRUE
