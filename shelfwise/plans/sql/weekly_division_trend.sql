WITH weekly AS (
    SELECT m.division, CAST(date_trunc('week', s.activity_day) AS DATE) AS week_start,
        CAST(coalesce(sum(s.ordered_units), 0) AS BIGINT) AS total_units
    FROM unit_sales AS s JOIN product_metadata AS m ON m.product_id = s.product_id
    GROUP BY m.division, week_start
)
SELECT division, week_start, total_units,
    total_units - lag(total_units) OVER (PARTITION BY division ORDER BY week_start) AS units_change
FROM weekly
