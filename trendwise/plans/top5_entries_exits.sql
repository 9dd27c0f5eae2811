-- DuckDB: items entering or leaving the top five between consecutive windows.
WITH counts AS (
  SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e, count(*) AS cnt
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL
  GROUP BY ALL
), top AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
    FROM counts) WHERE row_num <= 5
)
SELECT to_timestamp(cur.e * 300) AS window_end, cur.item_id, 'enter' AS change, cur.row_num, cur.cnt
FROM top cur WHERE NOT EXISTS (SELECT 1 FROM top p WHERE p.e = cur.e - 1 AND p.item_id = cur.item_id)
UNION ALL
SELECT to_timestamp((p.e + 1) * 300) AS window_end, p.item_id, 'exit' AS change, p.row_num, p.cnt
FROM top p WHERE NOT EXISTS (SELECT 1 FROM top cur WHERE cur.e = p.e + 1 AND cur.item_id = p.item_id)
