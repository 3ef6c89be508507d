WITH u AS (
    SELECT activity_day, product_id, ordered_units FROM (SELECT *, row_number() OVER () AS place FROM unit_sales)
    QUALIFY row_number() OVER (PARTITION BY activity_day, product_id ORDER BY place DESC) = 1
),
r AS (
    SELECT l.product_id, CAST(c."timestamp" AS DATE) AS activity_day, count(*) AS snapshots, min(c.sales_rank) AS best_rank
    FROM {{ clean_rank_scrapes }} AS c JOIN (SELECT DISTINCT * FROM asin_lookup) AS l ON l.asin = c.asin GROUP BY ALL
),
k AS (SELECT product_id, activity_day FROM u UNION SELECT product_id, activity_day FROM glance_views UNION SELECT product_id, activity_day FROM r),
m AS (
    SELECT product_id,
        CASE WHEN count(DISTINCT division) + max(CAST(division IS NULL AS INT)) = 1 THEN max(division) END AS division,
        CASE WHEN count(DISTINCT price) + max(CAST(price IS NULL AS INT)) = 1 THEN max(price) END AS price
    FROM product_metadata GROUP BY product_id
),
p AS (
    SELECT k.product_id, k.activity_day, arg_max(c.price_to, c.change_date) AS price
    FROM k JOIN price_changes AS c ON c.product_id = k.product_id AND c.change_date < k.activity_day GROUP BY ALL
)
SELECT k.product_id, k.activity_day, m.division, coalesce(p.price, m.price) AS price, u.ordered_units,
    coalesce(p.price, m.price) * u.ordered_units AS revenue, v.glance_views, coalesce(r.snapshots, 0) AS snapshots, r.best_rank
FROM k LEFT JOIN u USING (product_id, activity_day) LEFT JOIN r USING (product_id, activity_day)
LEFT JOIN (SELECT DISTINCT * FROM glance_views) AS v USING (product_id, activity_day)
LEFT JOIN m USING (product_id) LEFT JOIN p USING (product_id, activity_day)
