-- DuckDB: batches in which some (item_id, window_end) was written more than once.
WITH pairs AS (
  SELECT batch_id, item_id, window_end, count(*) AS c FROM view_counts_partial GROUP BY ALL
)
SELECT batch_id, sum(c) AS rows, count(*) AS distinct_rows, max(c) AS copies
FROM pairs GROUP BY batch_id HAVING max(c) > 1
