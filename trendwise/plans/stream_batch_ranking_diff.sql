-- DuckDB: ranked rows present in only one of the batch and the stream top five.
WITH split_lines AS (
  SELECT *, string_split(rtrim(value, ','), ',') AS parts FROM behavior_lines
), fields AS (
  SELECT *, len(parts) AS n,
         CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+') THEN TRY_CAST(parts[3] AS INTEGER) END AS category_id,
         parts[4] AS behavior,
         CASE WHEN regexp_full_match(parts[5], '[+-]?[0-9]+') THEN TRY_CAST(parts[5] AS BIGINT) END AS epoch_s
  FROM split_lines
), parsed AS (
  SELECT *, CASE WHEN user_id IS NULL THEN 'user_id'
                 WHEN item_id IS NULL THEN 'item_id'
                 WHEN category_id IS NULL THEN 'category_id'
                 WHEN n < 4 THEN 'behavior'
                 WHEN epoch_s IS NULL THEN 'epoch_s' END AS reason
  FROM fields
), files AS (
  SELECT file_name, max(file_mtime) AS file_mtime,
         max(epoch_s) FILTER (WHERE reason IS NULL) AS file_max_s,
         count(*) FILTER (WHERE reason IS NULL AND behavior = 'pv') AS views
  FROM parsed GROUP BY file_name
), ordered AS (
  SELECT *, row_number() OVER (ORDER BY file_mtime, file_name) AS seq FROM files
), progress AS (
  SELECT *, max(file_max_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen_max_s,
            max(file_max_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS threshold_s
  FROM ordered
), views AS (
  SELECT p.file_name, p.line_no, p.item_id, p.epoch_s, g.seq, g.threshold_s
  FROM parsed p JOIN progress g USING (file_name)
  WHERE p.reason IS NULL AND p.behavior = 'pv'
), pairs AS (
  SELECT *, (CAST(floor(epoch_s / 300) AS BIGINT) + i) * 300 AS end_s
  FROM views, range(1, 13) AS r(i)
)
, batch_counts AS (
  SELECT item_id, end_s, count(*) AS cnt FROM pairs GROUP BY ALL
), stream_counts AS (
  SELECT item_id, end_s, count(*) AS cnt FROM pairs WHERE threshold_s IS NULL OR end_s > threshold_s GROUP BY ALL
), batch_top AS (
  SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
                 FROM batch_counts) WHERE row_num <= 5
), stream_top AS (
  SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
                 FROM stream_counts) WHERE row_num <= 5
)
SELECT 'batch' AS side, to_timestamp(end_s) AS window_end, row_num, item_id, cnt
FROM (SELECT * FROM batch_top EXCEPT SELECT * FROM stream_top)
UNION ALL
SELECT 'stream' AS side, to_timestamp(end_s) AS window_end, row_num, item_id, cnt
FROM (SELECT * FROM stream_top EXCEPT SELECT * FROM batch_top)
