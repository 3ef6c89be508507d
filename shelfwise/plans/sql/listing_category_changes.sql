WITH l AS (SELECT * FROM {{ clean_rank_scrapes }} AS r WHERE category IS NOT NULL),
g AS (SELECT asin, count(DISTINCT category) AS n FROM l GROUP BY asin HAVING count(DISTINCT category) >= 2),
f AS (SELECT asin, category FROM (
    SELECT asin, category, row_number() OVER (PARTITION BY asin ORDER BY "timestamp" ASC, category ASC) AS rn FROM l
) AS x WHERE rn = 1),
z AS (SELECT asin, category FROM (
    SELECT asin, category, row_number() OVER (PARTITION BY asin ORDER BY "timestamp" DESC, category ASC) AS rn FROM l
) AS y WHERE rn = 1)
SELECT g.asin, CAST(g.n AS BIGINT) AS n_categories, f.category AS first_category, z.category AS last_category
FROM g JOIN f ON f.asin = g.asin JOIN z ON z.asin = g.asin
