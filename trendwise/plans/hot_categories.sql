-- DuckDB: the five most viewed categories of every sliding window.
WITH counts AS (
  SELECT category_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e, count(*) AS cnt
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND category_id IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY e ORDER BY cnt DESC, category_id) AS INTEGER) AS row_num
  FROM counts
)
SELECT to_timestamp(e * 300) AS window_end, row_num, category_id, cnt FROM ranked WHERE row_num <= 5
