-- DuckDB: per sliding window and category, its share of the window's views and the change against one hour earlier.
WITH v AS (
  SELECT category_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior = 'pv'
), totals AS (
  SELECT e, count(*) AS total FROM v GROUP BY e
), shares AS (
  SELECT v.category_id, v.e, count(*) AS views, count(*) / max(t.total) AS share
  FROM v JOIN totals t USING (e)
  WHERE v.category_id IS NOT NULL
  GROUP BY v.category_id, v.e
)
SELECT to_timestamp(s.e * 300) AS window_end, s.category_id, s.views, s.share,
       coalesce(p.share, 0.0) AS previous_share, s.share - coalesce(p.share, 0.0) AS change
FROM shares s LEFT JOIN shares p ON p.category_id = s.category_id AND p.e = s.e - 12
