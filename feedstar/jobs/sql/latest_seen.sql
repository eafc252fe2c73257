-- First and last load time and loads per (genre id, name).
SELECT genre_id, genre_name, min(ingestion_ts) AS first_seen_ts, max(ingestion_ts) AS last_seen_ts,
       count(DISTINCT ingestion_ts) AS n_loads
FROM (SELECT source_file, ingestion_ts, pos,
       CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.id') AS BIGINT) END AS genre_id,
       CASE WHEN json_type(el, '$.name') = 'VARCHAR' THEN json_extract_string(el, '$.name') END AS genre_name
FROM (SELECT source_file, ingestion_ts, unnest(arr) AS el, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos
      FROM (SELECT source_file, ingestion_ts,
                   CASE WHEN json_type(CAST(raw_genres AS JSON), '$.genres') = 'ARRAY'
                        THEN CAST(json_extract(CAST(raw_genres AS JSON), '$.genres') AS JSON[]) END AS arr
            FROM genre_lists))) GROUP BY ALL
