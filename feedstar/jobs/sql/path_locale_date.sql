-- Locale, ranking date and page number parsed from each distinct feed key.
SELECT source_file,
       nullif(regexp_extract(source_file, 'feed_movie_([a-z]{2}_[a-z]{2})', 1), '') AS file_locale,
       CAST(try_strptime(nullif(regexp_extract(source_file, 'movie/([0-9]{8})/', 1), ''), '%Y%m%d') AS DATE) AS file_ranking_date,
       CAST(nullif(regexp_extract(source_file, '_([0-9]+)\.json$', 1), '') AS BIGINT) AS page_no
FROM (SELECT DISTINCT source_file FROM feed_pages WHERE source_file IS NOT NULL)
