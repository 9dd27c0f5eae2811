-- DuckDB: page views of behavior_log with their event time.
SELECT item_id, user_id, category_id, to_timestamp(epoch_s) AS event_time
FROM behavior_log
WHERE behavior = 'pv' AND item_id IS NOT NULL
