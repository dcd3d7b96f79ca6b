-- uses: catalog_products, tracked_products
SELECT line_no, product, replace(product, '_', ' ') AS display_name, repaired,
       line_no IN (SELECT line_no FROM tracked_products) AS tracked
FROM catalog_products
WHERE product IS NOT NULL
