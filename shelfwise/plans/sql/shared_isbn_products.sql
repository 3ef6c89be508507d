SELECT isbn, list_sort(list(DISTINCT product_id)) AS product_ids
FROM product_metadata WHERE isbn IS NOT NULL
GROUP BY isbn HAVING count(DISTINCT product_id) >= 2
