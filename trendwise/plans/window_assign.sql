-- DuckDB: every page view in each of the 12 one-hour windows sliding by five minutes that hold it.
SELECT item_id,
       to_timestamp(epoch_s) AS event_time,
       to_timestamp((CAST(floor(epoch_s / 300) AS BIGINT) + i) * 300 - 3600) AS window_start,
       to_timestamp((CAST(floor(epoch_s / 300) AS BIGINT) + i) * 300) AS window_end
FROM behavior_log, range(1, 13) AS r(i)
WHERE behavior = 'pv' AND item_id IS NOT NULL
