WITH t AS (
    SELECT m.division, m.imprint, CAST(coalesce(sum(s.ordered_units), 0) AS BIGINT) AS total_units
    FROM unit_sales AS s JOIN product_metadata AS m ON m.product_id = s.product_id
    GROUP BY m.division, m.imprint
)
SELECT division, imprint, total_units,
    CASE WHEN sum(total_units) OVER (PARTITION BY division) = 0 THEN NULL
         ELSE CAST(total_units AS DOUBLE) / CAST(sum(total_units) OVER (PARTITION BY division) AS DOUBLE) END AS share
FROM t
