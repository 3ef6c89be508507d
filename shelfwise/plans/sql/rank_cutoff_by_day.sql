WITH snaps AS (SELECT CAST("timestamp" AS DATE) AS activity_day, sales_rank FROM {{ clean_rank_scrapes }}),
days AS (
    SELECT activity_day, count(*) AS n, count(sales_rank) AS m, max(sales_rank) AS largest, (9 * count(*)) // 10 AS k
    FROM snaps GROUP BY activity_day
),
ordered AS (
    SELECT activity_day, sales_rank, row_number() OVER (PARTITION BY activity_day ORDER BY sales_rank) AS pos
    FROM snaps WHERE sales_rank IS NOT NULL
)
SELECT d.activity_day, CAST(d.n AS BIGINT) AS snapshots, CAST(d.k AS BIGINT) AS k,
    CAST(CASE WHEN d.m = 0 THEN NULL WHEN d.k = 0 THEN 0 WHEN d.k <= d.m THEN o.sales_rank ELSE d.largest END AS BIGINT) AS cutoff
FROM days AS d LEFT JOIN ordered AS o ON o.activity_day = d.activity_day AND o.pos = d.k
