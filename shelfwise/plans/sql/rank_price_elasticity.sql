WITH changes AS (
    SELECT product_id, change_date, first(price_from) AS price_from, first(price_to) AS price_to
    FROM (SELECT DISTINCT * FROM price_changes) AS c
    GROUP BY product_id, change_date
),
best AS (
    SELECT a.product_id, CAST(r."timestamp" AS DATE) AS activity_day, min(r.sales_rank) AS best_rank
    FROM {{ clean_rank_scrapes }} AS r JOIN asin_lookup AS a ON a.asin = r.asin
    WHERE r.sales_rank IS NOT NULL
    GROUP BY a.product_id, activity_day
),
windows AS (
    SELECT c.product_id, c.change_date,
        avg(CASE WHEN b.activity_day <= c.change_date THEN b.best_rank END) AS rank_before,
        avg(CASE WHEN b.activity_day > c.change_date THEN b.best_rank END) AS rank_after
    FROM changes AS c LEFT JOIN best AS b
        ON b.product_id = c.product_id AND b.activity_day BETWEEN c.change_date - 13 AND c.change_date + 14
    GROUP BY c.product_id, c.change_date
)
SELECT w.product_id, w.change_date, c.price_from, c.price_to, w.rank_before, w.rank_after,
    w.rank_after - w.rank_before AS rank_change
FROM windows AS w JOIN changes AS c ON c.product_id = w.product_id AND c.change_date = w.change_date
