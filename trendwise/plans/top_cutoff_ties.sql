-- DuckDB: windows whose fifth and sixth ranked items have equal counts.
WITH counts AS (
  SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e, count(*) AS cnt
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS row_num FROM counts
), ties AS (
  SELECT e, max(cnt) FILTER (WHERE row_num = 5) AS c5, max(cnt) FILTER (WHERE row_num = 6) AS c6
  FROM ranked GROUP BY e
)
SELECT to_timestamp(t.e * 300) AS window_end, t.c5 AS cnt,
       count(*) AS tied_items, count(*) FILTER (WHERE r.row_num <= 5) AS ranked_in
FROM ties t JOIN ranked r ON r.e = t.e AND r.cnt = t.c5
WHERE t.c5 = t.c6
GROUP BY t.e, t.c5
