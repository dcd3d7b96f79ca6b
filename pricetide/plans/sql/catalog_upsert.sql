-- uses: catalog_fields
WITH kept AS (
    SELECT producto AS name, cantidad_g_ml AS quantity_raw, url, tipo_producto AS pricing,
           porcion::DOUBLE AS portion
    FROM product_catalog WHERE producto IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY producto)
), edition AS (
    SELECT name, quantity_raw, url, pricing, portion
    FROM catalog_fields WHERE status = 'ok'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY name)
)
SELECT *, 'unchanged' AS action FROM (FROM edition INTERSECT FROM kept)
UNION ALL
SELECT *, if(name IN (SELECT name FROM kept), 'updated', 'inserted')
FROM (FROM edition EXCEPT FROM kept)
UNION ALL
SELECT *, 'retired' FROM kept ANTI JOIN edition USING (name)
