SELECT c.*, lower(replace(coalesce(fixed_name, producto), ' ', '_')) AS product,
       fixed_name IS NOT NULL AS repaired
FROM product_catalog c LEFT JOIN name_aliases ON raw_name = producto
