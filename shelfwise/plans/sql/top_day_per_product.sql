SELECT product_id, activity_day, ordered_units FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ordered_units DESC NULLS LAST, activity_day ASC) AS rn
    FROM unit_sales
) AS ranked WHERE rn = 1
