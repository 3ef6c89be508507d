SELECT category, CASE
      WHEN replace(replace(category, ' (Books)', ''), '&', 'and') IN ('Emotional Self Help', 'Self Help Stress Management', 'Practical and Motivational Self Help', 'Stress', 'Applied Psychotherapy', 'Popular Psychology', 'Psychology and Mental Health', 'Art Relaxation and Therapy') THEN 'Self Help/Psychology'
      WHEN replace(replace(category, ' (Books)', ''), '&', 'and') IN ('Medicine and Nursing', 'Medical Sciences A-Z', 'General Medical Issues Guides', 'Higher Education of Biological Sciences') THEN 'Medical/Science'
      WHEN replace(replace(category, ' (Books)', ''), '&', 'and') IN ('Biographies and Memoirs', 'Women''s Biographies') THEN 'Biographies'
      WHEN replace(replace(category, ' (Books)', ''), '&', 'and') IN ('Fiction', 'Literary Fiction', 'Romance') THEN 'Fiction'
      WHEN replace(replace(category, ' (Books)', ''), '&', 'and') IN ('Healthy Eating', 'Italian Food and Drink', 'Festive and Seasonal Dishes', 'Quick and Easy Meals', 'Weight Control Nutrition', 'Barbecues', 'Spirits and Cocktails') THEN 'Food and Drink'
      WHEN replace(replace(category, ' (Books)', ''), '&', 'and') IN ('Families and Parents', 'Home and Garden') THEN 'Lifestyle/Family'
      WHEN replace(replace(category, ' (Books)', ''), '&', 'and') IN ('Tarot') THEN 'Tarot'
    END AS category_group, count(*) AS rows
FROM rank_scrapes WHERE category IS NOT NULL AND category <> ''
GROUP BY category
