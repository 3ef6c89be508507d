WITH d AS (SELECT product_id, activity_day, sum(ordered_units) AS units FROM unit_sales GROUP BY product_id, activity_day)
SELECT a.product_id, a.activity_day, CAST(sum(b.units) AS BIGINT) AS week_units, CAST(sum(b.units) AS DOUBLE) / 7 AS mean_sales
FROM d AS a JOIN d AS b ON b.product_id = a.product_id AND b.activity_day BETWEEN a.activity_day - 6 AND a.activity_day
GROUP BY a.product_id, a.activity_day
