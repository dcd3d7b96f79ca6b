-- uses: catalog_products
SELECT product, line_no, url, tipo_producto AS pricing, porcion
FROM catalog_products
WHERE product IS NOT NULL AND tipo_producto IN ('kilo', 'unidad')
QUALIFY line_no = max(line_no) OVER (PARTITION BY product)
