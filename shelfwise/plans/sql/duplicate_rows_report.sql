SELECT "timestamp", sales_rank, asin, category, region, pages, stockmessage, avg_review_score, no_reviews, CAST(rn AS INTEGER) AS row_num
FROM (SELECT *, row_number() OVER (PARTITION BY "timestamp", sales_rank, asin, category, region, pages, stockmessage, avg_review_score, no_reviews) AS rn FROM rank_scrapes) AS numbered
WHERE rn > 1
