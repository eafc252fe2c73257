-- Entry values a strict typed read would reject, with the value as written.
WITH e AS (
  SELECT source_file, ingestion_ts, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS el
  FROM (SELECT source_file, ingestion_ts,
               CASE WHEN json_type(CAST(raw_movies AS JSON), '$.results') = 'ARRAY'
                    THEN CAST(json_extract(CAST(raw_movies AS JSON), '$.results') AS JSON[]) END AS arr
        FROM feed_pages)),
f AS (SELECT source_file, ingestion_ts, pos, field, json_extract(el, '$.' || field) AS v
      FROM e, (VALUES ('id'), ('vote_count'), ('popularity'), ('vote_average'), ('release_date'), ('genre_ids')) AS t(field)
      WHERE json_type(el) = 'OBJECT'),
p AS (SELECT *, json_type(v) AS t FROM f WHERE v IS NOT NULL AND json_type(v) <> 'NULL')
SELECT source_file, ingestion_ts, pos, field,
       CASE WHEN t = 'VARCHAR' THEN json_extract_string(v, '$') ELSE CAST(v AS VARCHAR) END AS raw_value
FROM p
WHERE NOT CASE
  WHEN field IN ('id', 'vote_count') THEN t IN ('BIGINT', 'UBIGINT') OR (t = 'DOUBLE' AND CAST(v AS DOUBLE) = floor(CAST(v AS DOUBLE)))
  WHEN field IN ('popularity', 'vote_average') THEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  WHEN field = 'release_date' THEN t = 'VARCHAR'
       AND regexp_full_match(json_extract_string(v, '$'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       AND try_strptime(json_extract_string(v, '$'), '%Y-%m-%d') IS NOT NULL
  ELSE t = 'ARRAY' AND list_bool_and(list_transform(CAST(v AS JSON[]),
         lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'NULL') OR (json_type(x) = 'DOUBLE' AND CAST(x AS DOUBLE) = floor(CAST(x AS DOUBLE)))))
END
