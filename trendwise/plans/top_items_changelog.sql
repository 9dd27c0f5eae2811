-- DuckDB: changes from the top five of events before 2026-03-05 00:00 UTC to the top five of all events.
WITH v AS (
  SELECT item_id, epoch_s FROM behavior_log WHERE behavior = 'pv' AND item_id IS NOT NULL
), new_counts AS (
  SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e, count(*) AS cnt
  FROM v, range(1, 13) AS r(i) GROUP BY ALL
), old_counts AS (
  SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e, count(*) AS cnt
  FROM v, range(1, 13) AS r(i) WHERE epoch_s < 1772668800 GROUP BY ALL
), new_top AS (
  SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
                 FROM new_counts) WHERE row_num <= 5
), old_top AS (
  SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
                 FROM old_counts) WHERE row_num <= 5
)
SELECT false AS is_add, item_id, to_timestamp(e * 300) AS window_end, cnt, row_num
FROM (SELECT item_id, e, cnt, row_num FROM old_top EXCEPT SELECT item_id, e, cnt, row_num FROM new_top)
UNION ALL
SELECT true AS is_add, item_id, to_timestamp(e * 300) AS window_end, cnt, row_num
FROM (SELECT item_id, e, cnt, row_num FROM new_top EXCEPT SELECT item_id, e, cnt, row_num FROM old_top)
