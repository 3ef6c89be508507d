SELECT asin, CAST("timestamp" AS DATE) AS activity_day, count(*) AS snapshots, min(sales_rank) AS min_rank, max(sales_rank) AS max_rank
FROM {{ clean_rank_scrapes }} AS r
GROUP BY asin, activity_day HAVING count(*) >= 2
