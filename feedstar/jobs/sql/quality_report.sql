-- The 27 data checks over the raw tables and the models built from them.
WITH stg AS (SELECT movie_id, title, original_title, overview, release_date, language_code, popularity, vote_average,
       vote_count, genre_ids, file_locale, file_ranking_date, ingestion_ts
FROM (SELECT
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
WHERE json_type(el) = 'OBJECT')),
sg AS (SELECT DISTINCT genre_id, genre_name, ingestion_ts FROM (SELECT source_file, ingestion_ts, pos,
       CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.id') AS BIGINT) END AS genre_id,
       CASE WHEN json_type(el, '$.name') = 'VARCHAR' THEN json_extract_string(el, '$.name') END AS genre_name
FROM (SELECT source_file, ingestion_ts, unnest(arr) AS el, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos
      FROM (SELECT source_file, ingestion_ts,
                   CASE WHEN json_type(CAST(raw_genres AS JSON), '$.genres') = 'ARRAY'
                        THEN CAST(json_extract(CAST(raw_genres AS JSON), '$.genres') AS JSON[]) END AS arr
            FROM genre_lists)))),
sl AS (SELECT DISTINCT * FROM (SELECT
       CASE WHEN json_type(el, '$.iso_639_1') = 'VARCHAR' THEN json_extract_string(el, '$.iso_639_1') END AS language_iso_code,
       CASE WHEN json_type(el, '$.english_name') = 'VARCHAR' THEN json_extract_string(el, '$.english_name') END AS language_name,
       ingestion_ts
FROM (SELECT ingestion_ts, unnest(CASE WHEN json_type(CAST(raw_languages AS JSON)) = 'ARRAY'
                                       THEN CAST(CAST(raw_languages AS JSON) AS JSON[]) END) AS el
      FROM language_lists))),
snap AS (WITH runs AS (SELECT genre_id, ingestion_ts, min(genre_name) AS name FROM (SELECT DISTINCT genre_id, genre_name, ingestion_ts FROM (SELECT source_file, ingestion_ts, pos,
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
FROM opens),
dg AS (SELECT genre_id, genre_name FROM (
  SELECT genre_id, genre_name, row_number() OVER (PARTITION BY genre_id ORDER BY ingestion_ts DESC, genre_name ASC NULLS LAST) AS rn
  FROM (SELECT source_file, ingestion_ts, pos,
       CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.id') AS BIGINT) END AS genre_id,
       CASE WHEN json_type(el, '$.name') = 'VARCHAR' THEN json_extract_string(el, '$.name') END AS genre_name
FROM (SELECT source_file, ingestion_ts, unnest(arr) AS el, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos
      FROM (SELECT source_file, ingestion_ts,
                   CASE WHEN json_type(CAST(raw_genres AS JSON), '$.genres') = 'ARRAY'
                        THEN CAST(json_extract(CAST(raw_genres AS JSON), '$.genres') AS JSON[]) END AS arr
            FROM genre_lists))) WHERE genre_id IS NOT NULL) WHERE rn = 1),
dl AS (SELECT language_iso_code, language_name FROM (
  SELECT *, row_number() OVER (PARTITION BY language_iso_code ORDER BY ingestion_ts DESC, language_name ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM (SELECT
       CASE WHEN json_type(el, '$.iso_639_1') = 'VARCHAR' THEN json_extract_string(el, '$.iso_639_1') END AS language_iso_code,
       CASE WHEN json_type(el, '$.english_name') = 'VARCHAR' THEN json_extract_string(el, '$.english_name') END AS language_name,
       ingestion_ts
FROM (SELECT ingestion_ts, unnest(CASE WHEN json_type(CAST(raw_languages AS JSON)) = 'ARRAY'
                                       THEN CAST(CAST(raw_languages AS JSON) AS JSON[]) END) AS el
      FROM language_lists))) WHERE language_iso_code IS NOT NULL) WHERE rn = 1),
fact AS (SELECT movie_id, title, release_date, language_code, file_locale, popularity, vote_average, vote_count,
       unnest(genre_ids) AS genre_id
FROM (SELECT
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
WHERE json_type(el) = 'OBJECT'))
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM (
SELECT 'feed_pages' AS table_name, 'raw_movies' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM feed_pages WHERE raw_movies IS NULL) AS failures
UNION ALL SELECT 'feed_pages' AS table_name, 'source_file' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM feed_pages WHERE source_file IS NULL) AS failures
UNION ALL SELECT 'feed_pages' AS table_name, 'ingestion_ts' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM feed_pages WHERE ingestion_ts IS NULL) AS failures
UNION ALL SELECT 'genre_lists' AS table_name, 'raw_genres' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM genre_lists WHERE raw_genres IS NULL) AS failures
UNION ALL SELECT 'genre_lists' AS table_name, 'ingestion_ts' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM genre_lists WHERE ingestion_ts IS NULL) AS failures
UNION ALL SELECT 'language_lists' AS table_name, 'raw_languages' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM language_lists WHERE raw_languages IS NULL) AS failures
UNION ALL SELECT 'language_lists' AS table_name, 'ingestion_ts' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM language_lists WHERE ingestion_ts IS NULL) AS failures
UNION ALL SELECT 'stg_movies' AS table_name, 'movie_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM stg WHERE movie_id IS NULL) AS failures
UNION ALL SELECT 'stg_genres' AS table_name, 'genre_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM sg WHERE genre_id IS NULL) AS failures
UNION ALL SELECT 'stg_genres' AS table_name, 'genre_name' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM sg WHERE genre_name IS NULL) AS failures
UNION ALL SELECT 'stg_languages' AS table_name, 'language_iso_code' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM sl WHERE language_iso_code IS NULL) AS failures
UNION ALL SELECT 'stg_languages' AS table_name, 'language_name' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM sl WHERE language_name IS NULL) AS failures
UNION ALL SELECT 'snap_genres' AS table_name, 'genre_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM snap WHERE genre_id IS NULL) AS failures
UNION ALL SELECT 'snap_genres' AS table_name, 'genre_name' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM snap WHERE genre_name IS NULL) AS failures
UNION ALL SELECT 'dim_genres' AS table_name, 'genre_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dg WHERE genre_id IS NULL) AS failures
UNION ALL SELECT 'dim_languages' AS table_name, 'language_iso_code' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dl WHERE language_iso_code IS NULL) AS failures
UNION ALL SELECT 'fact_movies_genres' AS table_name, 'movie_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM fact WHERE movie_id IS NULL) AS failures
UNION ALL SELECT 'fact_movies_genres' AS table_name, 'language_code' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM fact WHERE language_code IS NULL) AS failures
UNION ALL SELECT 'fact_movies_genres' AS table_name, 'file_locale' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM fact WHERE file_locale IS NULL) AS failures
UNION ALL SELECT 'fact_movies_genres' AS table_name, 'genre_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM fact WHERE genre_id IS NULL) AS failures
UNION ALL SELECT 'stg_genres', 'genre_id', 'unique', (SELECT count(*) FROM (SELECT genre_id, ingestion_ts FROM sg WHERE genre_id IS NOT NULL GROUP BY genre_id, ingestion_ts HAVING count(*) > 1))
UNION ALL SELECT 'stg_languages', 'language_iso_code', 'unique', (SELECT count(*) FROM (SELECT language_iso_code, ingestion_ts FROM sl WHERE language_iso_code IS NOT NULL GROUP BY language_iso_code, ingestion_ts HAVING count(*) > 1))
UNION ALL SELECT 'snap_genres', 'genre_id', 'unique', (SELECT count(*) FROM (SELECT genre_id FROM snap WHERE genre_id IS NOT NULL AND valid_to IS NULL GROUP BY genre_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_genres', 'genre_id', 'unique', (SELECT count(*) FROM (SELECT genre_id FROM dg WHERE genre_id IS NOT NULL GROUP BY genre_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_languages', 'language_iso_code', 'unique', (SELECT count(*) FROM (SELECT language_iso_code FROM dl WHERE language_iso_code IS NOT NULL GROUP BY language_iso_code HAVING count(*) > 1))
UNION ALL SELECT 'stg_movies', 'vote_average', 'between', (SELECT count(*) FROM stg WHERE vote_average < 0 OR vote_average > 10)
UNION ALL SELECT 'fact_movies_genres', 'file_locale', 'accepted_values', (SELECT count(*) FROM fact WHERE file_locale IS NOT NULL AND file_locale NOT IN ('pt_br', 'en_us'))
)
