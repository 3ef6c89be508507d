SELECT activity_day, product_id, ordered_units,
    CAST(ordered_units AS BIGINT) - lag(ordered_units) OVER (
        PARTITION BY product_id ORDER BY activity_day ASC NULLS FIRST, ordered_units ASC NULLS FIRST
    ) AS units_diff
FROM unit_sales
