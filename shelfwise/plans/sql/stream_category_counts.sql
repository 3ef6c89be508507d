SELECT category, count(*) AS category_count, CAST(CASE WHEN count(sales_rank) = 0 THEN NULL ELSE sum(sales_rank) // count(sales_rank) END AS BIGINT) AS avg_sales_rank
FROM {{ clean_rank_scrapes }} AS r GROUP BY category
