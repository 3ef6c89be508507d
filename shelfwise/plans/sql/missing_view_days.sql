SELECT s.activity_day, s.product_id, CAST(sum(s.ordered_units) AS BIGINT) AS units
FROM unit_sales AS s
WHERE NOT EXISTS (SELECT 1 FROM glance_views AS g WHERE g.activity_day = s.activity_day AND g.product_id = s.product_id)
GROUP BY s.activity_day, s.product_id
