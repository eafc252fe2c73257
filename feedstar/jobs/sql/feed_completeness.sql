-- Per ranking date and locale: files, entries, short files and greatest page.
SELECT file_ranking_date, file_locale, count(*) AS n_files, sum(n) AS n_entries,
       count(*) FILTER (WHERE n < 20) AS short_files, max(page) AS max_page
FROM (SELECT *, coalesce(CASE WHEN json_type(CAST(raw_movies AS JSON), '$.results') = 'ARRAY'
                              THEN json_array_length(CAST(raw_movies AS JSON), '$.results') END, 0) AS n,
             CASE WHEN json_type(CAST(raw_movies AS JSON), '$.page') IN ('BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(CAST(raw_movies AS JSON), '$.page') AS BIGINT) END AS page,
             row_number() OVER (PARTITION BY source_file ORDER BY ingestion_ts DESC, raw_movies DESC) AS rn
      FROM (SELECT *, nullif(regexp_extract(source_file, 'feed_movie_([a-z]{2}_[a-z]{2})', 1), '') AS file_locale,
                   CAST(try_strptime(nullif(regexp_extract(source_file, 'movie/([0-9]{8})/', 1), ''), '%Y%m%d') AS DATE) AS file_ranking_date
            FROM feed_pages)
      WHERE file_locale IS NOT NULL AND file_ranking_date IS NOT NULL)
WHERE rn = 1
GROUP BY ALL
