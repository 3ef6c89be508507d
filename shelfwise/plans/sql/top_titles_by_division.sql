WITH t AS (
    SELECT m.division, m.isbn, m.product_title, CAST(coalesce(sum(s.ordered_units), 0) AS BIGINT) AS total_units
    FROM unit_sales AS s JOIN product_metadata AS m ON m.product_id = s.product_id
    GROUP BY m.division, m.isbn, m.product_title
),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY division ORDER BY total_units DESC, isbn ASC NULLS FIRST, product_title ASC NULLS FIRST
    ) AS position
    FROM t
)
SELECT division, CAST(position AS INTEGER) AS position, isbn, product_title, total_units FROM r WHERE position <= 10
