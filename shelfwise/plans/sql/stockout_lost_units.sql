WITH u AS (
    SELECT activity_day, product_id, ordered_units FROM (SELECT *, row_number() OVER () AS place FROM unit_sales)
    QUALIFY row_number() OVER (PARTITION BY activity_day, product_id ORDER BY place DESC) = 1
),
o AS (
    SELECT l.product_id, CAST(c."timestamp" AS DATE) AS activity_day
    FROM {{ clean_rank_scrapes }} AS c JOIN asin_lookup AS l ON l.asin = c.asin
    GROUP BY ALL HAVING bool_and(lower(c.stock_message) LIKE '%out of stock%')
),
e AS (
    SELECT o.product_id, o.activity_day, avg(b.ordered_units) AS expected_units
    FROM o LEFT JOIN (SELECT * FROM u ANTI JOIN o USING (product_id, activity_day)) AS b
        ON b.product_id = o.product_id AND b.activity_day BETWEEN o.activity_day - 28 AND o.activity_day - 1
    GROUP BY ALL
)
SELECT e.product_id, e.activity_day, u.ordered_units, e.expected_units,
    CASE WHEN e.expected_units - u.ordered_units IS NOT NULL THEN greatest(e.expected_units - u.ordered_units, 0) END AS lost_units
FROM e LEFT JOIN u USING (product_id, activity_day)
