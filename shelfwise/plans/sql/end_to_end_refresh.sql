SELECT 'raw' AS layer, 'product_metadata' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM product_metadata
UNION ALL
SELECT 'raw' AS layer, 'asin_lookup' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM asin_lookup
UNION ALL
SELECT 'raw' AS layer, 'price_changes' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM price_changes
UNION ALL
SELECT 'raw' AS layer, 'unit_sales' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM unit_sales
UNION ALL
SELECT 'raw' AS layer, 'glance_views' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM glance_views
UNION ALL
SELECT 'raw' AS layer, 'rank_scrapes' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM rank_scrapes
UNION ALL
SELECT 'audit', 'quality_audit', CAST(count(*) AS BIGINT) FROM {{ quality_audit }} AS a
UNION ALL
SELECT 'staging', 'unit_sales', CAST(count(*) AS BIGINT) FROM unit_sales AS t
UNION ALL
SELECT 'staging', 'glance_views', CAST(count(*) AS BIGINT) FROM glance_views AS t
UNION ALL
SELECT 'staging', 'price_changes', CAST(count(*) AS BIGINT) FROM price_changes AS t
UNION ALL
SELECT 'staging', 'asin_lookup', CAST(count(*) AS BIGINT) FROM asin_lookup AS t
UNION ALL
SELECT 'staging', 'product_metadata', CAST(count(*) AS BIGINT) FROM product_metadata AS t
UNION ALL
SELECT 'staging', 'sales_rank', CAST(count(*) AS BIGINT) FROM {{ clean_rank_scrapes }} AS t
UNION ALL
SELECT 'staging', 'metadata_asin', CAST(count(*) AS BIGINT) FROM {{ metadata_asin_merge }} AS t
UNION ALL
SELECT 'export', 'unit_sales', CAST(count(*) AS BIGINT) FROM unit_sales AS t
UNION ALL
SELECT 'export', 'glance_views', CAST(count(*) AS BIGINT) FROM glance_views AS t
UNION ALL
SELECT 'export', 'price_changes', CAST(count(*) AS BIGINT) FROM price_changes AS t
UNION ALL
SELECT 'export', 'asin_lookup', CAST(count(*) AS BIGINT) FROM asin_lookup AS t
UNION ALL
SELECT 'export', 'product_metadata', CAST(count(*) AS BIGINT) FROM product_metadata AS t
UNION ALL
SELECT 'export', 'sales_rank', CAST(count(*) AS BIGINT) FROM {{ clean_rank_scrapes }} AS t
UNION ALL
SELECT 'export', 'metadata_asin', CAST(count(*) AS BIGINT) FROM {{ metadata_asin_merge }} AS t
