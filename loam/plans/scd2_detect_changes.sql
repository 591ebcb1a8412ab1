-- Which feed images differ from the catalogue row, and in which columns.
WITH f AS (SELECT DISTINCT * FROM shop_product_changes)
SELECT f.change_id, f.product_id,
  list_filter([
    CASE WHEN f.product_name IS DISTINCT FROM p.product_name THEN 'product_name' END,
    CASE WHEN f.category_id IS DISTINCT FROM p.category_id THEN 'category_id' END,
    CASE WHEN f.supplier_id IS DISTINCT FROM p.supplier_id THEN 'supplier_id' END,
    CASE WHEN f.price IS DISTINCT FROM p.price THEN 'price' END,
    CASE WHEN f.available_quantity IS DISTINCT FROM p.available_quantity THEN 'available_quantity' END,
    CASE WHEN f.description IS DISTINCT FROM p.description THEN 'description' END], lambda x: x IS NOT NULL) AS changed_columns,
  (f.product_name IS DISTINCT FROM p.product_name OR f.category_id IS DISTINCT FROM p.category_id
   OR f.supplier_id IS DISTINCT FROM p.supplier_id OR f.price IS DISTINCT FROM p.price
   OR f.available_quantity IS DISTINCT FROM p.available_quantity
   OR f.description IS DISTINCT FROM p.description) AS is_change
FROM f JOIN shop_products p ON p.product_id = f.product_id
