SELECT CAST("timestamp" AS DATE) AS activity_day, category, count(*) AS snapshots, count(DISTINCT asin) AS listings,
    avg(sales_rank) AS mean_rank, avg(avg_review_score) AS mean_score
FROM {{ clean_rank_scrapes }} AS r
GROUP BY activity_day, category
