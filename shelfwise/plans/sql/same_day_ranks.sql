SELECT s.activity_day, m.isbn, m.product_title, m.division, m.imprint, s.ordered_units, r.sales_rank
FROM unit_sales AS s
JOIN product_metadata AS m ON m.product_id = s.product_id
JOIN asin_lookup AS a ON a.product_id = s.product_id
JOIN {{ clean_rank_scrapes }} AS r ON r.asin = a.asin AND CAST(r."timestamp" AS DATE) = s.activity_day
WHERE m.division = 'Harbour Lane'
