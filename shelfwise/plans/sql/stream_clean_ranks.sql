SELECT * FROM {{ clean_rank_scrapes }} AS r
