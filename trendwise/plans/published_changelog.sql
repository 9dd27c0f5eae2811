-- DuckDB: changes from the latest published ranking to the event-log ranking, up to the last published window.
WITH old_top AS (
  SELECT DISTINCT p.item_id, p.window_end, p.cnt, p.row_num
  FROM published_top_items p
  JOIN (SELECT window_end, max(published_at) AS latest FROM published_top_items GROUP BY window_end) l
    ON p.window_end = l.window_end AND p.published_at = l.latest
), counts AS (
  SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e, count(*) AS cnt
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL
  GROUP BY ALL
), new_top AS (
  SELECT item_id, to_timestamp(e * 300) AS window_end, cnt, row_num FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
    FROM counts) WHERE row_num <= 5
  AND to_timestamp(e * 300) <= (SELECT max(window_end) FROM published_top_items)
)
SELECT false AS is_add, * FROM (SELECT * FROM old_top EXCEPT SELECT * FROM new_top)
UNION ALL
SELECT true AS is_add, * FROM (SELECT * FROM new_top EXCEPT SELECT * FROM old_top)
