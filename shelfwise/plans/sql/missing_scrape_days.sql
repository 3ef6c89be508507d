WITH d AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS activity_day FROM rank_scrapes),
calendar AS (
    SELECT CAST(unnest(generate_series(CAST(min(activity_day) AS TIMESTAMP), CAST(max(activity_day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS activity_day
    FROM d
)
SELECT activity_day FROM calendar WHERE activity_day NOT IN (SELECT activity_day FROM d)
