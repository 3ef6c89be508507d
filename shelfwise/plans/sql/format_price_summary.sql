SELECT format, count(DISTINCT product_id) AS products, min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM (SELECT DISTINCT * FROM product_metadata) AS d
GROUP BY format
