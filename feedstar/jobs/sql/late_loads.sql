-- (key, load time) loaded on a later calendar day than the ranking date.
SELECT source_file, ingestion_ts, file_locale, file_ranking_date,
       CAST(CAST(ingestion_ts AS DATE) - file_ranking_date AS INTEGER) AS days_late
FROM (SELECT DISTINCT source_file, ingestion_ts,
             nullif(regexp_extract(source_file, 'feed_movie_([a-z]{2}_[a-z]{2})', 1), '') AS file_locale,
             CAST(try_strptime(nullif(regexp_extract(source_file, 'movie/([0-9]{8})/', 1), ''), '%Y%m%d') AS DATE) AS file_ranking_date
      FROM feed_pages)
WHERE file_ranking_date IS NOT NULL AND file_ranking_date < CAST(ingestion_ts AS DATE)
