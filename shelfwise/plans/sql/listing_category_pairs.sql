SELECT asin, category, count(*) AS snapshots FROM rank_scrapes GROUP BY asin, category
