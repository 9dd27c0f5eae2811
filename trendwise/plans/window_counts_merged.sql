-- DuckDB: partial counts merged per item and window, each batch's contribution counted once.
SELECT item_id, window_end, sum(cnt) AS cnt, count(*) AS batches
FROM (SELECT DISTINCT batch_id, item_id, window_end, cnt FROM view_counts_partial)
GROUP BY item_id, window_end
