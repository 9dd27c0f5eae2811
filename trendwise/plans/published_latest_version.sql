-- DuckDB: each window's latest published version, repeated rows once.
SELECT DISTINCT p.window_end, p.row_num, p.item_id, p.cnt, p.published_at
FROM published_top_items p
JOIN (SELECT window_end, max(published_at) AS latest FROM published_top_items GROUP BY window_end) l
  ON p.window_end = l.window_end AND p.published_at = l.latest
