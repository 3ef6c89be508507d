SELECT product_id, min(activity_day) AS first_day, max(activity_day) AS last_day,
    count(DISTINCT activity_day) AS reported_days,
    count(DISTINCT CASE WHEN ordered_units > 0 THEN activity_day END) AS selling_days,
    CAST(coalesce(sum(ordered_units), 0) AS BIGINT) AS total_units
FROM unit_sales
GROUP BY product_id
