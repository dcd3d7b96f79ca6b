-- uses: ingest_stream, stream_append_prices, extract_prices, day_prices
WITH offers AS (
    SELECT price_date, product, price FROM ingest_stream
    UNION ALL
    SELECT price_date, product, price FROM stream_append_prices
    UNION ALL
    SELECT price_date, product, price FROM extract_prices
    WHERE status <> 'no_page' AND price_date = (SELECT max(fecha) + 1 FROM price_history)
)
SELECT price_date, product, cents / 100 AS price, 1::BIGINT AS n_rows, 0 AS n_offers
FROM day_prices
UNION ALL
SELECT price_date, product, CASE WHEN min(price) = max(price) THEN min(price) END, 1, count(*)::INT
FROM offers
GROUP BY price_date, product
