WITH m AS (SELECT DISTINCT * FROM product_metadata),
m1 AS (SELECT * FROM m WHERE product_id IN (SELECT product_id FROM m GROUP BY product_id HAVING count(*) = 1)),
a AS (SELECT DISTINCT product_id, asin FROM asin_lookup),
a1 AS (SELECT product_id, min(asin) AS asin FROM a GROUP BY product_id HAVING count(*) = 1),
p AS (SELECT DISTINCT * FROM price_changes),
p1 AS (SELECT * FROM p WHERE product_id IN (SELECT product_id FROM p GROUP BY product_id HAVING count(*) = 1))
SELECT s.activity_day, s.product_id, s.ordered_units, m1.isbn, m1.product_title, m1.author_name, m1.price, m1.format,
    m1.division, m1.imprint, a1.asin, p1.change_date, p1.price_from, p1.price_to
FROM unit_sales AS s
LEFT JOIN m1 ON m1.product_id = s.product_id
LEFT JOIN a1 ON a1.product_id = s.product_id
LEFT JOIN p1 ON p1.product_id = s.product_id
