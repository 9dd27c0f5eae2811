-- DuckDB: pages, share of text and repeated payloads of every host.
WITH hosts AS (
  SELECT page_id, html,
         nullif(translate(split_part(split_part(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), '@', -1), ':', 1),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
         min(page_id) OVER (PARTITION BY html) AS first_page,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(html,
           '<!--.*?(-->|\z)', '', 'gs'), '<script.*?(</script>|\z)', '', 'gis'),
           '<style.*?(</style>|\z)', '', 'gis'), '<[^>]*(>|\z)', '', 'gs') AS text
  FROM site_pages
)
SELECT host, count(*) AS pages, sum(length(text)) / nullif(sum(length(html)), 0) AS text_share,
       count(*) FILTER (html <> '' AND page_id > first_page) AS repeated
FROM hosts
WHERE host IS NOT NULL
GROUP BY host
