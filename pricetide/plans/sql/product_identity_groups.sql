-- uses: catalog_products
WITH RECURSIVE links AS (
    SELECT a.line_no AS a, b.line_no AS b
    FROM catalog_products a JOIN catalog_products b USING (product)
    UNION
    SELECT a.line_no, b.line_no FROM catalog_products a JOIN catalog_products b USING (url)
), reached (line_no, other) AS (
    SELECT line_no, line_no FROM catalog_products
    UNION
    SELECT line_no, b FROM reached JOIN links ON a = other
)
SELECT r.line_no, min(other) AS group_id, count(*) AS n_lines,
       arg_max(product, other) FILTER (product IS NOT NULL) AS current_product
FROM reached r JOIN catalog_products c ON c.line_no = other
GROUP BY r.line_no
