-- DuckDB: rows per exact behaviour value, and whether it counts as a page view.
SELECT behavior, count(*) AS rows, behavior = 'pv' AS is_view FROM behavior_log GROUP BY behavior
