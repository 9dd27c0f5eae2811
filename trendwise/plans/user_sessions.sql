-- DuckDB: each user's visits, separated by more than half an hour without events.
WITH ordered AS (
  SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS gap
  FROM behavior_log
  WHERE user_id IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800)
              OVER (PARTITION BY user_id ORDER BY epoch_s RANGE UNBOUNDED PRECEDING) AS session
  FROM ordered
)
SELECT user_id, to_timestamp(min(epoch_s)) AS session_start, to_timestamp(max(epoch_s)) AS session_end,
       count(*) AS events, count(*) FILTER (behavior = 'pv') AS views,
       count(DISTINCT item_id) FILTER (behavior = 'pv') AS items, count(*) FILTER (behavior = 'buy') AS buys
FROM numbered
GROUP BY user_id, session
