SELECT activity_day, product_id, count(*) AS row_count FROM unit_sales
GROUP BY activity_day, product_id HAVING count(*) > 1
