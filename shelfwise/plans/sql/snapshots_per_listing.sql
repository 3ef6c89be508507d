SELECT asin, count(*) AS snapshots FROM {{ clean_rank_scrapes }} AS r GROUP BY asin
