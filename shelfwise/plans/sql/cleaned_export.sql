SELECT 'unit_sales' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM unit_sales AS t
UNION ALL
SELECT 'glance_views' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM glance_views AS t
UNION ALL
SELECT 'price_changes' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM price_changes AS t
UNION ALL
SELECT 'asin_lookup' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM asin_lookup AS t
UNION ALL
SELECT 'product_metadata' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM product_metadata AS t
UNION ALL
SELECT 'sales_rank' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM {{ clean_rank_scrapes }} AS t
UNION ALL
SELECT 'metadata_asin' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM {{ metadata_asin_merge }} AS t
