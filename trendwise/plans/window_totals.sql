-- DuckDB: views and distinct items per sliding window.
SELECT to_timestamp(e * 300) AS window_end, count(*) AS views, count(DISTINCT item_id) AS items
FROM (
  SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL
)
GROUP BY e
