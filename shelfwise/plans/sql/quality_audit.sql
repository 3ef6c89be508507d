SELECT 'product_metadata' AS table_name, 'duplicate_key' AS check_name, CAST(count(*) AS BIGINT) AS violations
FROM (SELECT product_id FROM product_metadata GROUP BY product_id HAVING count(*) > 1) AS k
UNION ALL
SELECT 'asin_lookup' AS table_name, 'duplicate_key' AS check_name, CAST(count(*) AS BIGINT) AS violations
FROM (SELECT product_id FROM asin_lookup GROUP BY product_id HAVING count(*) > 1) AS k
UNION ALL
SELECT 'price_changes' AS table_name, 'duplicate_key' AS check_name, CAST(count(*) AS BIGINT) AS violations
FROM (SELECT product_id FROM price_changes GROUP BY product_id HAVING count(*) > 1) AS k
UNION ALL
SELECT 'glance_views' AS table_name, 'duplicate_key' AS check_name, CAST(count(*) AS BIGINT) AS violations
FROM (SELECT activity_day, product_id FROM glance_views GROUP BY activity_day, product_id HAVING count(*) > 1) AS k
UNION ALL
SELECT 'unit_sales' AS table_name, 'duplicate_key' AS check_name, CAST(count(*) AS BIGINT) AS violations
FROM (SELECT activity_day, product_id FROM unit_sales GROUP BY activity_day, product_id HAVING count(*) > 1) AS k
UNION ALL
SELECT 'rank_scrapes', 'duplicate_row', CAST((SELECT count(*) FROM rank_scrapes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rank_scrapes) AS d) AS BIGINT)
UNION ALL
SELECT 'rank_scrapes', 'missing_value', CAST(count(*) AS BIGINT) FROM ({{ missing_fields_report }}) AS m
