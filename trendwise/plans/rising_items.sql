-- DuckDB: per sliding window, the five items whose views grew most against the window one hour earlier.
WITH counts AS (
  SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e, count(*) AS cnt
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL
  GROUP BY ALL
), growth AS (
  SELECT c.item_id, c.e, c.cnt, coalesce(p.cnt, 0) AS previous_cnt, c.cnt - coalesce(p.cnt, 0) AS growth
  FROM counts c LEFT JOIN counts p ON p.item_id = c.item_id AND p.e = c.e - 12
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY e ORDER BY growth DESC, item_id) AS INTEGER) AS row_num
  FROM growth WHERE growth > 0
)
SELECT to_timestamp(e * 300) AS window_end, row_num, item_id, cnt, previous_cnt, growth
FROM ranked WHERE row_num <= 5
