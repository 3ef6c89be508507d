SELECT lower(trim(division, ' ')) AS division_key, list_sort(list(DISTINCT division)) AS variants,
    count(DISTINCT product_id) AS products
FROM product_metadata WHERE division IS NOT NULL
GROUP BY division_key HAVING count(DISTINCT division) >= 2
