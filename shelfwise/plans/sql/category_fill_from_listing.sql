WITH d AS (SELECT DISTINCT * FROM rank_scrapes),
labels AS (
    SELECT asin, category, count(*) AS n FROM d WHERE category IS NOT NULL AND category <> '' GROUP BY asin, category
),
best AS (
    SELECT asin, category AS fill FROM (
        SELECT asin, category, row_number() OVER (PARTITION BY asin ORDER BY n DESC, category ASC) AS rn FROM labels
    ) WHERE rn = 1
),
filled AS (
    SELECT d."timestamp", d.sales_rank, d.asin,
        CASE WHEN d.category IS NULL OR d.category = '' THEN best.fill ELSE d.category END AS category,
        d.pages, d.stockmessage, d.avg_review_score, d.no_reviews
    FROM d LEFT JOIN best ON best.asin = d.asin
)
SELECT "timestamp", sales_rank, asin,
    CASE
      WHEN replace(replace(category, ' (Books)', ''), '&', 'and') IN ('Emotional Self Help', 'Self Help Stress Management', 'Practical and Motivational Self Help', 'Stress', 'Applied Psychotherapy', 'Popular Psychology', 'Psychology and Mental Health', 'Art Relaxation and Therapy') THEN 'Self Help/Psychology'
      WHEN replace(replace(category, ' (Books)', ''), '&', 'and') IN ('Medicine and Nursing', 'Medical Sciences A-Z', 'General Medical Issues Guides', 'Higher Education of Biological Sciences') THEN 'Medical/Science'
      WHEN replace(replace(category, ' (Books)', ''), '&', 'and') IN ('Biographies and Memoirs', 'Women''s Biographies') THEN 'Biographies'
      WHEN replace(replace(category, ' (Books)', ''), '&', 'and') IN ('Fiction', 'Literary Fiction', 'Romance') THEN 'Fiction'
      WHEN replace(replace(category, ' (Books)', ''), '&', 'and') IN ('Healthy Eating', 'Italian Food and Drink', 'Festive and Seasonal Dishes', 'Quick and Easy Meals', 'Weight Control Nutrition', 'Barbecues', 'Spirits and Cocktails') THEN 'Food and Drink'
      WHEN replace(replace(category, ' (Books)', ''), '&', 'and') IN ('Families and Parents', 'Home and Garden') THEN 'Lifestyle/Family'
      WHEN replace(replace(category, ' (Books)', ''), '&', 'and') IN ('Tarot') THEN 'Tarot'
    END AS category,
    pages, CASE WHEN coalesce(rtrim(trim(stockmessage, ' '), '.'), '') = '' THEN 'Unknown' ELSE rtrim(trim(stockmessage, ' '), '.') END AS stock_message, avg_review_score, no_reviews
FROM filled WHERE category IS NOT NULL
