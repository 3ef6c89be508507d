SELECT DISTINCT * FROM rank_scrapes
