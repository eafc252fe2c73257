-- Expected landing key rebuilt from locale, ranking date and the document's page.
SELECT source_file, page, expected_key, coalesce(expected_key = source_file, false) AS matches
FROM (SELECT source_file, page,
             'movie/' || strftime(d, '%Y%m%d') || '/feed_movie_' || loc || '_' || strftime(d, '%Y%m%d') || '_' || CAST(page AS VARCHAR) || '.json' AS expected_key
      FROM (SELECT DISTINCT source_file, raw_movies,
                   CASE WHEN json_type(CAST(raw_movies AS JSON), '$.page') IN ('BIGINT', 'UBIGINT')
                        THEN CAST(json_extract(CAST(raw_movies AS JSON), '$.page') AS BIGINT) END AS page,
                   nullif(regexp_extract(source_file, 'feed_movie_([a-z]{2}_[a-z]{2})', 1), '') AS loc,
                   CAST(try_strptime(nullif(regexp_extract(source_file, 'movie/([0-9]{8})/', 1), ''), '%Y%m%d') AS DATE) AS d
            FROM feed_pages WHERE source_file IS NOT NULL))
