-- DuckDB: items written with more than one category, their usual category and conflicting rows.
WITH pairs AS (
  SELECT item_id, category_id, count(*) AS n FROM behavior_log
  WHERE item_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY n DESC, category_id) AS r FROM pairs
)
SELECT item_id, max(category_id) FILTER (WHERE r = 1) AS usual_category, count(*) AS categories,
       sum(n) AS rows, coalesce(sum(n) FILTER (WHERE r > 1), 0) AS conflicting_rows
FROM ranked GROUP BY item_id HAVING count(*) > 1
