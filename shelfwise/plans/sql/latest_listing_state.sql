SELECT "timestamp", sales_rank, asin, category, pages, stock_message, avg_review_score, no_reviews
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY asin ORDER BY "timestamp" DESC, sales_rank ASC NULLS LAST, pages ASC NULLS LAST,
            no_reviews ASC NULLS LAST, avg_review_score ASC NULLS LAST, stock_message ASC NULLS LAST, category ASC NULLS LAST
    ) AS rn
    FROM {{ clean_rank_scrapes }} AS r
) AS ranked
WHERE rn = 1
