SELECT * FROM rank_scrapes
WHERE "timestamp" IS NULL OR sales_rank IS NULL OR asin IS NULL OR asin = '' OR category IS NULL OR category = ''
    OR region IS NULL OR region = '' OR pages IS NULL OR stockmessage IS NULL OR stockmessage = ''
    OR avg_review_score IS NULL OR no_reviews IS NULL
