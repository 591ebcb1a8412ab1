-- Products with references to mis-spelt categories cleared.
SELECT p.product_id, p.product_name,
       CASE WHEN p.category_id IN (SELECT category_id FROM shop_categories
                                   WHERE category_name <> lower(trim(category_name)))
            THEN NULL ELSE p.category_id END AS category_id,
       p.supplier_id, p.price, p.available_quantity, p.description
FROM shop_products p
