-- Staged locales outside {en_us, pt_br} with their row counts.
SELECT file_locale, count(*) AS n_rows FROM (SELECT
  CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.id') AS BIGINT) END AS movie_id,
  CASE WHEN json_type(el, '$.title') = 'VARCHAR' THEN json_extract_string(el, '$.title') END AS title,
  CASE WHEN json_type(el, '$.original_title') = 'VARCHAR' THEN json_extract_string(el, '$.original_title') END AS original_title,
  CASE WHEN json_type(el, '$.overview') = 'VARCHAR' THEN json_extract_string(el, '$.overview') END AS overview,
  CASE WHEN json_type(el, '$.release_date') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(el, '$.release_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(json_extract_string(el, '$.release_date'), '%Y-%m-%d') AS DATE) END AS release_date,
  CASE WHEN json_type(el, '$.original_language') = 'VARCHAR' THEN json_extract_string(el, '$.original_language') END AS language_code,
  CASE WHEN json_type(el, '$.popularity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.popularity') AS DOUBLE) END AS popularity,
  CASE WHEN json_type(el, '$.vote_average') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.vote_average') AS DOUBLE) END AS vote_average,
  CASE WHEN json_type(el, '$.vote_count') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.vote_count') AS BIGINT) END AS vote_count,
  CASE WHEN json_type(el, '$.genre_ids') = 'ARRAY'
       THEN list_transform(CAST(json_extract(el, '$.genre_ids') AS JSON[]),
                           lambda x: CASE WHEN json_type(x) IN ('BIGINT', 'UBIGINT') THEN CAST(x AS BIGINT) END) END AS genre_ids,
  nullif(regexp_extract(source_file, 'feed_movie_([a-z]{2}_[a-z]{2})', 1), '') AS file_locale,
  CAST(try_strptime(nullif(regexp_extract(source_file, 'movie/([0-9]{8})/', 1), ''), '%Y%m%d') AS DATE) AS file_ranking_date,
  ingestion_ts, source_file, page, pos
FROM (SELECT source_file, ingestion_ts,
       CASE WHEN json_type(doc, '$.page') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(doc, '$.page') AS BIGINT) END AS page,
       pos, el
FROM (SELECT source_file, ingestion_ts, doc,
             unnest(arr) AS el, generate_subscripts(arr, 1) - 1 AS pos
      FROM (SELECT source_file, ingestion_ts, CAST(raw_movies AS JSON) AS doc,
                   CASE WHEN json_type(CAST(raw_movies AS JSON), '$.results') = 'ARRAY'
                        THEN CAST(json_extract(CAST(raw_movies AS JSON), '$.results') AS JSON[]) END AS arr
            FROM feed_pages)))
WHERE json_type(el) = 'OBJECT')
WHERE file_locale IS NOT NULL AND file_locale NOT IN ('en_us', 'pt_br') GROUP BY file_locale
