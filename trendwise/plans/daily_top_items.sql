-- DuckDB: the ten most viewed items of each UTC calendar day.
WITH counts AS (
  SELECT CAST(floor(epoch_s / 86400) AS BIGINT) AS d, item_id, count(*) AS cnt
  FROM behavior_log WHERE behavior = 'pv' AND item_id IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY d ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
  FROM counts
)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, row_num, item_id, cnt FROM ranked WHERE row_num <= 10
