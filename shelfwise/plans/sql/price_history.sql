WITH c AS (SELECT DISTINCT product_id, change_date, price_from, price_to FROM price_changes),
f AS (SELECT product_id, min(change_date) AS first_date FROM c GROUP BY product_id),
ranges AS (
    SELECT c.product_id, DATE '2023-01-01' AS valid_from, c.price_from AS price
    FROM c JOIN f ON f.product_id = c.product_id AND f.first_date = c.change_date
    WHERE f.first_date >= DATE '2023-01-01'
    UNION ALL
    SELECT product_id, CAST(change_date + 1 AS DATE), price_to FROM c
)
SELECT product_id, valid_from,
    CAST(lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) - 1 AS DATE) AS valid_to, price
FROM ranges
