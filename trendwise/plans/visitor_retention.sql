-- DuckDB: shoppers of each first day who come back on later days.
WITH days AS (
  SELECT DISTINCT user_id, CAST(floor(epoch_s / 86400) AS INTEGER) AS day
  FROM behavior_log
  WHERE user_id IS NOT NULL
), visits AS (
  SELECT day, min(day) OVER (PARTITION BY user_id) AS first_day FROM days
)
SELECT DATE '1970-01-01' + first_day AS first_day, day - first_day AS days_after, count(*) AS visitors,
       count(*) / max(count(*)) OVER (PARTITION BY visits.first_day) AS share
FROM visits
GROUP BY visits.first_day, day
