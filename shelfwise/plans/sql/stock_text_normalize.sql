SELECT stockmessage, CASE WHEN coalesce(rtrim(trim(stockmessage, ' '), '.'), '') = '' THEN 'Unknown' ELSE rtrim(trim(stockmessage, ' '), '.') END AS stock_message, count(*) AS rows FROM rank_scrapes GROUP BY stockmessage
