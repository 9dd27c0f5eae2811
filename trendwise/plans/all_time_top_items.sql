-- DuckDB: the ten most viewed items of the whole log.
WITH counts AS (
  SELECT item_id, count(*) AS cnt FROM behavior_log
  WHERE behavior = 'pv' AND item_id IS NOT NULL GROUP BY item_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num FROM counts
)
SELECT row_num, item_id, cnt FROM ranked WHERE row_num <= 10
