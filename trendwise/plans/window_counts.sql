-- DuckDB: page views per item and sliding window (one hour, every five minutes).
SELECT item_id, to_timestamp(e * 300) AS window_end, count(*) AS cnt
FROM (
  SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL
)
GROUP BY item_id, e
