-- Per genre id: versions, changes, first start, current and distinct names.
SELECT genre_id, count(*) AS n_versions, count(*) - 1 AS n_changes, min(valid_from) AS first_seen,
       max(CASE WHEN valid_to IS NULL THEN genre_name END) AS current_name, count(DISTINCT genre_name) AS distinct_names
FROM (WITH runs AS (SELECT genre_id, ingestion_ts, min(genre_name) AS name FROM (SELECT DISTINCT genre_id, genre_name, ingestion_ts FROM (SELECT source_file, ingestion_ts, pos,
       CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.id') AS BIGINT) END AS genre_id,
       CASE WHEN json_type(el, '$.name') = 'VARCHAR' THEN json_extract_string(el, '$.name') END AS genre_name
FROM (SELECT source_file, ingestion_ts, unnest(arr) AS el, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos
      FROM (SELECT source_file, ingestion_ts,
                   CASE WHEN json_type(CAST(raw_genres AS JSON), '$.genres') = 'ARRAY'
                        THEN CAST(json_extract(CAST(raw_genres AS JSON), '$.genres') AS JSON[]) END AS arr
            FROM genre_lists)))) GROUP BY ALL),
seq AS (SELECT *, lag(name) OVER w AS prev, row_number() OVER w AS rn
        FROM runs WINDOW w AS (PARTITION BY genre_id ORDER BY ingestion_ts)),
opens AS (SELECT genre_id, name, ingestion_ts FROM seq WHERE rn = 1 OR name IS DISTINCT FROM prev)
SELECT genre_id, name AS genre_name, ingestion_ts AS snapshot_ts,
       md5(CAST(genre_id AS VARCHAR) || '|' || CAST(ingestion_ts AS VARCHAR)) AS scd_id,
       ingestion_ts AS valid_from, lead(ingestion_ts) OVER (PARTITION BY genre_id ORDER BY ingestion_ts) AS valid_to
FROM opens) GROUP BY genre_id
