-- Suppliers taken in id order unless their email or phone was taken already.
{{star_schema}}
SELECT supplier_key, supplier_name, contact_phone, contact_email, address, city, country FROM dim_supplier
