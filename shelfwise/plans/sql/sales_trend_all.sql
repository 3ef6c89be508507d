SELECT activity_day, product_id, ordered_units,
    CAST(sum(ordered_units) OVER (
        PARTITION BY product_id ORDER BY activity_day RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ) AS BIGINT) AS running_total,
    round(avg(ordered_units) OVER (
        PARTITION BY product_id ORDER BY activity_day ASC NULLS FIRST, ordered_units ASC NULLS FIRST
        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW
    ), 4) AS mean_sales
FROM unit_sales
