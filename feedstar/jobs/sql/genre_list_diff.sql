-- Genres added, removed or renamed at each genre list load compared with the previous load.
WITH loads AS (SELECT ingestion_ts, lag(ingestion_ts) OVER (ORDER BY ingestion_ts) AS prev_ts
               FROM (SELECT DISTINCT ingestion_ts FROM genre_lists)),
items AS (SELECT ingestion_ts, genre_id, min(genre_name) AS name FROM (SELECT source_file, ingestion_ts, pos,
       CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.id') AS BIGINT) END AS genre_id,
       CASE WHEN json_type(el, '$.name') = 'VARCHAR' THEN json_extract_string(el, '$.name') END AS genre_name
FROM (SELECT source_file, ingestion_ts, unnest(arr) AS el, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos
      FROM (SELECT source_file, ingestion_ts,
                   CASE WHEN json_type(CAST(raw_genres AS JSON), '$.genres') = 'ARRAY'
                        THEN CAST(json_extract(CAST(raw_genres AS JSON), '$.genres') AS JSON[]) END AS arr
            FROM genre_lists))) WHERE genre_id IS NOT NULL GROUP BY ALL),
cur AS (SELECT l.ingestion_ts, l.prev_ts, i.genre_id, i.name FROM loads l JOIN items i USING (ingestion_ts)),
before AS (SELECT l.ingestion_ts, l.prev_ts, i.genre_id, i.name FROM loads l JOIN items i ON i.ingestion_ts = l.prev_ts)
SELECT coalesce(c.ingestion_ts, b.ingestion_ts) AS ingestion_ts, coalesce(c.genre_id, b.genre_id) AS genre_id,
       CASE WHEN b.genre_id IS NULL THEN 'added' WHEN c.genre_id IS NULL THEN 'removed' ELSE 'renamed' END AS change,
       CASE WHEN c.genre_id IS NULL OR b.genre_id IS NOT NULL THEN b.name END AS old_name,
       CASE WHEN b.genre_id IS NULL OR c.genre_id IS NOT NULL THEN c.name END AS new_name
FROM cur c FULL OUTER JOIN before b ON c.ingestion_ts = b.ingestion_ts AND c.genre_id = b.genre_id
WHERE coalesce(c.prev_ts, b.prev_ts) IS NOT NULL
  AND (b.genre_id IS NULL OR c.genre_id IS NULL OR c.name IS DISTINCT FROM b.name)
