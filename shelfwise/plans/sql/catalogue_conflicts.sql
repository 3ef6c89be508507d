SELECT product_id, count(*) AS versions, count(DISTINCT price) AS prices, min(price) AS min_price, max(price) AS max_price
FROM (SELECT DISTINCT * FROM product_metadata) AS v
GROUP BY product_id HAVING count(*) >= 2
