-- uses: page_prices, tracked_products
SELECT fecha AS price_date, product, seq,
       if(pricing = 'kilo', unit_price, shelf_price) AS price,
       if(pricing = 'kilo', unit_status, shelf_status) AS status
FROM (SELECT DISTINCT seq, fecha, url FROM product_pages)
JOIN page_prices USING (seq)
JOIN tracked_products USING (url)
