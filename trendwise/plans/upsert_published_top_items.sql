-- DuckDB: the latest published ranking with every window of the fresh ranking replaced whole.
WITH old_top AS (
  SELECT DISTINCT p.window_end, p.row_num, p.item_id, p.cnt
  FROM published_top_items p
  JOIN (SELECT window_end, max(published_at) AS latest FROM published_top_items GROUP BY window_end) l
    ON p.window_end = l.window_end AND p.published_at = l.latest
), counts AS (
  SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e, count(*) AS cnt
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL
  GROUP BY ALL
), new_top AS (
  SELECT to_timestamp(e * 300) AS window_end, row_num, item_id, cnt FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
    FROM counts) WHERE row_num <= 5
)
SELECT window_end, row_num, item_id, cnt, 'published' AS source FROM old_top
WHERE window_end NOT IN (SELECT window_end FROM new_top)
UNION ALL
SELECT window_end, row_num, item_id, cnt, 'new' AS source FROM new_top
