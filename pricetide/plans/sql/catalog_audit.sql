-- uses: catalog_products
WITH checks AS (
    SELECT line_no,
           producto IS NULL AS no_name,
           url IS NULL AS no_url,
           coalesce(tipo_producto, '') NOT IN ('kilo', 'unidad') AS bad_pricing,
           coalesce(porcion, 0) <= 0 AS no_portion,
           EXISTS (FROM catalog_products o WHERE o.product = c.product AND o.line_no <> c.line_no)
               AS repeated_product,
           EXISTS (FROM catalog_products o WHERE o.url = c.url AND o.product <> c.product)
               AS shared_url,
           url IS NOT NULL AND url NOT IN (SELECT url FROM product_pages) AS never_captured,
           product IS NOT NULL AND product NOT IN (SELECT producto FROM price_history)
               AS never_stored
    FROM catalog_products c
)
SELECT line_no, issue
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (line_no)) INTO NAME issue VALUE applies)
WHERE applies
