-- uses: page_offers
WITH expected AS (
    SELECT unnest((SELECT list(DISTINCT fecha) FROM product_pages)) AS price_date, product, pricing
    FROM tracked_products
), latest AS (
    FROM page_offers QUALIFY seq = max(seq) OVER (PARTITION BY price_date, product)
)
SELECT price_date, product, pricing, coalesce(price, 0) AS price,
       coalesce(status, 'no_page') AS status, seq
FROM expected LEFT JOIN latest USING (price_date, product)
