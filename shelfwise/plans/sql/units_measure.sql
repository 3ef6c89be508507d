SELECT division, CAST(date_trunc('month', activity_day) AS DATE) AS month, CAST(sum(ordered_units) AS BIGINT) AS total_units
FROM {{ sales_model_wide }} AS model
GROUP BY division, month
