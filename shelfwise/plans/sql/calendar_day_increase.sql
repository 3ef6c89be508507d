WITH d AS (SELECT product_id, activity_day, sum(ordered_units) AS units FROM unit_sales GROUP BY product_id, activity_day),
r AS (
    SELECT a.product_id, a.activity_day, CAST(a.units - b.units AS BIGINT) AS units_diff
    FROM d AS a JOIN d AS b ON b.product_id = a.product_id AND b.activity_day = a.activity_day - 1
    WHERE a.units IS NOT NULL AND b.units IS NOT NULL
)
SELECT product_id, activity_day, units_diff FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY units_diff DESC, activity_day ASC) AS rn FROM r
) AS ranked WHERE rn = 1
