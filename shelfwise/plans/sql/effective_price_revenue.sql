WITH catalogue AS (
    SELECT product_id, max(price) AS price FROM product_metadata GROUP BY product_id
    HAVING count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) = 1
),
changes AS (SELECT DISTINCT product_id, change_date, price_to FROM price_changes),
priced AS (
    SELECT s.activity_day, s.product_id, s.ordered_units,
        coalesce(
            (SELECT arg_max(c.price_to, c.change_date) FROM changes AS c
             WHERE c.product_id = s.product_id AND c.change_date < s.activity_day),
            k.price
        ) AS price
    FROM unit_sales AS s JOIN catalogue AS k ON k.product_id = s.product_id
)
SELECT activity_day, product_id, ordered_units, price, price * ordered_units AS revenue FROM priced
