SELECT 'sales_unknown_product' AS check_name, CAST(count(*) AS BIGINT) AS violations
FROM unit_sales AS s WHERE NOT EXISTS (SELECT 1 FROM product_metadata AS m WHERE m.product_id = s.product_id)
UNION ALL
SELECT 'views_unknown_product', CAST(count(*) AS BIGINT)
FROM glance_views AS g WHERE NOT EXISTS (SELECT 1 FROM product_metadata AS m WHERE m.product_id = g.product_id)
UNION ALL
SELECT 'change_unknown_product', CAST(count(*) AS BIGINT)
FROM price_changes AS p WHERE NOT EXISTS (SELECT 1 FROM product_metadata AS m WHERE m.product_id = p.product_id)
UNION ALL
SELECT 'product_without_listing', CAST(count(DISTINCT product_id) AS BIGINT)
FROM product_metadata AS m WHERE NOT EXISTS (SELECT 1 FROM asin_lookup AS a WHERE a.product_id = m.product_id)
UNION ALL
SELECT 'scrape_unknown_listing', CAST(count(*) AS BIGINT)
FROM rank_scrapes AS r WHERE NOT EXISTS (SELECT 1 FROM asin_lookup AS a WHERE a.asin = r.asin)
