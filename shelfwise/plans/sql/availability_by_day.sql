SELECT CAST("timestamp" AS DATE) AS activity_day, stock_message, count(*) AS snapshots, count(DISTINCT asin) AS listings
FROM {{ clean_rank_scrapes }} AS r
GROUP BY activity_day, stock_message
