WITH divisions AS (
    SELECT product_id, min(division) AS division FROM product_metadata GROUP BY product_id
    HAVING count(division) = 0 OR (count(division) = count(*) AND min(division) = max(division))
),
both_feeds AS (
    SELECT product_id, CAST(date_trunc('month', activity_day) AS DATE) AS month, ordered_units AS units, CAST(NULL AS INTEGER) AS views FROM unit_sales
    UNION ALL
    SELECT product_id, CAST(date_trunc('month', activity_day) AS DATE), CAST(NULL AS INTEGER), glance_views FROM glance_views
),
g AS (
    SELECT d.division, b.month, coalesce(sum(b.units), 0) AS units, coalesce(sum(b.views), 0) AS views
    FROM both_feeds AS b JOIN divisions AS d ON d.product_id = b.product_id
    GROUP BY d.division, b.month
)
SELECT division, month, CAST(units AS BIGINT) AS units, CAST(views AS BIGINT) AS views,
    CASE WHEN views = 0 THEN NULL ELSE CAST(units AS DOUBLE) / CAST(views AS DOUBLE) END AS conversion
FROM g
