-- DuckDB: the three most viewed items of each category in every sliding window.
WITH counts AS (
  SELECT category_id, item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e, count(*) AS cnt
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND category_id IS NOT NULL AND item_id IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY e, category_id ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
  FROM counts
)
SELECT to_timestamp(e * 300) AS window_end, category_id, row_num, item_id, cnt FROM ranked WHERE row_num <= 3
