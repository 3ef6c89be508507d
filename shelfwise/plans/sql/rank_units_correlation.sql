WITH b AS (
    SELECT a.product_id, CAST(r."timestamp" AS DATE) AS activity_day, min(r.sales_rank) AS best_rank
    FROM {{ clean_rank_scrapes }} AS r JOIN asin_lookup AS a ON a.asin = r.asin
    WHERE r.sales_rank IS NOT NULL
    GROUP BY a.product_id, activity_day
),
u AS (SELECT product_id, activity_day, sum(ordered_units) AS units FROM unit_sales GROUP BY product_id, activity_day),
p AS (
    SELECT b.product_id, CAST(b.best_rank AS DOUBLE) AS x, CAST(u.units AS DOUBLE) AS y
    FROM b JOIN u ON u.product_id = b.product_id AND u.activity_day = b.activity_day
    WHERE u.units IS NOT NULL
)
SELECT product_id, count(*) AS days,
    CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL ELSE corr(x, y) END AS correlation
FROM p GROUP BY product_id HAVING count(*) >= 3
