-- DuckDB: the five highest merged partial counts of every window.
WITH merged AS (
  SELECT item_id, window_end, sum(cnt) AS cnt
  FROM (SELECT DISTINCT batch_id, item_id, window_end, cnt FROM view_counts_partial)
  GROUP BY item_id, window_end
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
  FROM merged
)
SELECT item_id, window_end, cnt, row_num FROM ranked WHERE row_num <= 5
