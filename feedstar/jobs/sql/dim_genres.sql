-- Current genre names: the smallest name (NULL last) of each id's latest load, which is its open version.
SELECT genre_id, genre_name FROM (
  SELECT genre_id, genre_name, row_number() OVER (PARTITION BY genre_id ORDER BY ingestion_ts DESC, genre_name ASC NULLS LAST) AS rn
  FROM (SELECT source_file, ingestion_ts, pos,
       CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.id') AS BIGINT) END AS genre_id,
       CASE WHEN json_type(el, '$.name') = 'VARCHAR' THEN json_extract_string(el, '$.name') END AS genre_name
FROM (SELECT source_file, ingestion_ts, unnest(arr) AS el, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos
      FROM (SELECT source_file, ingestion_ts,
                   CASE WHEN json_type(CAST(raw_genres AS JSON), '$.genres') = 'ARRAY'
                        THEN CAST(json_extract(CAST(raw_genres AS JSON), '$.genres') AS JSON[]) END AS arr
            FROM genre_lists))) WHERE genre_id IS NOT NULL) WHERE rn = 1
