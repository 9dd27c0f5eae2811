-- DuckDB: page views per item and five-minute pane.
SELECT item_id, to_timestamp((CAST(floor(epoch_s / 300) AS BIGINT) + 1) * 300) AS pane_end, count(*) AS cnt
FROM behavior_log
WHERE behavior = 'pv' AND item_id IS NOT NULL
GROUP BY ALL
