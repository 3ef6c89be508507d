WITH days AS (
    SELECT DISTINCT asin, CAST("timestamp" AS DATE) AS activity_day
    FROM {{ clean_rank_scrapes }} AS r
    WHERE lower(stock_message) LIKE '%out of stock%'
),
labelled AS (
    SELECT asin, activity_day,
        CAST(activity_day - CAST(row_number() OVER (PARTITION BY asin ORDER BY activity_day) AS INTEGER) AS DATE) AS spell
    FROM days
)
SELECT asin, min(activity_day) AS spell_start, max(activity_day) AS spell_end, count(*) AS days
FROM labelled
GROUP BY asin, spell
