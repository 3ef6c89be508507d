SELECT region, count(*) AS rows FROM rank_scrapes GROUP BY region
