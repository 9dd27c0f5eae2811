-- DuckDB: the five most viewed items of every sliding window.
WITH counts AS (
  SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e, count(*) AS cnt
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
  FROM counts
)
SELECT item_id, to_timestamp(e * 300) AS window_end, cnt, row_num FROM ranked WHERE row_num <= 5
