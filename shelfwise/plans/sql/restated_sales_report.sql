SELECT activity_day, product_id,
    CAST(count(DISTINCT ordered_units) + max(CASE WHEN ordered_units IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS versions,
    min(ordered_units) AS min_units, max(ordered_units) AS max_units
FROM unit_sales
GROUP BY activity_day, product_id
HAVING count(DISTINCT ordered_units) + max(CASE WHEN ordered_units IS NULL THEN 1 ELSE 0 END) >= 2
