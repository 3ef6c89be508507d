WITH c AS (SELECT DISTINCT product_id, change_date FROM price_changes),
u AS (SELECT product_id, activity_day, sum(ordered_units) AS units FROM unit_sales GROUP BY product_id, activity_day),
w AS (
    SELECT c.product_id, c.change_date,
        coalesce(sum(CASE WHEN u.activity_day <= c.change_date THEN u.units END), 0) AS bef,
        coalesce(sum(CASE WHEN u.activity_day > c.change_date THEN u.units END), 0) AS aft
    FROM c LEFT JOIN u ON u.product_id = c.product_id
        AND u.activity_day BETWEEN c.change_date - 13 AND c.change_date + 14
    GROUP BY c.product_id, c.change_date
)
SELECT product_id, change_date, CAST(bef AS BIGINT) AS bef_units, CAST(aft AS BIGINT) AS aft_units,
    CASE WHEN bef = 0 THEN NULL ELSE CAST(sign((aft - bef)) * sign(bef) * ((abs((aft - bef)) * 20000 + abs(bef)) // (2 * abs(bef))) AS DOUBLE) / 100 END AS pct
FROM w
