-- Language name history by the same rule, keyed by code.
WITH runs AS (SELECT language_iso_code, ingestion_ts, min(language_name) AS name FROM (SELECT DISTINCT * FROM (SELECT
       CASE WHEN json_type(el, '$.iso_639_1') = 'VARCHAR' THEN json_extract_string(el, '$.iso_639_1') END AS language_iso_code,
       CASE WHEN json_type(el, '$.english_name') = 'VARCHAR' THEN json_extract_string(el, '$.english_name') END AS language_name,
       ingestion_ts
FROM (SELECT ingestion_ts, unnest(CASE WHEN json_type(CAST(raw_languages AS JSON)) = 'ARRAY'
                                       THEN CAST(CAST(raw_languages AS JSON) AS JSON[]) END) AS el
      FROM language_lists))) GROUP BY ALL),
seq AS (SELECT *, lag(name) OVER w AS prev, row_number() OVER w AS rn
        FROM runs WINDOW w AS (PARTITION BY language_iso_code ORDER BY ingestion_ts)),
opens AS (SELECT language_iso_code, name, ingestion_ts FROM seq WHERE rn = 1 OR name IS DISTINCT FROM prev)
SELECT language_iso_code, name AS language_name, ingestion_ts AS snapshot_ts,
       md5(CAST(language_iso_code AS VARCHAR) || '|' || CAST(ingestion_ts AS VARCHAR)) AS scd_id,
       ingestion_ts AS valid_from, lead(ingestion_ts) OVER (PARTITION BY language_iso_code ORDER BY ingestion_ts) AS valid_to
FROM opens
