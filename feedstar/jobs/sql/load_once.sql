-- Matching landed objects not yet loaded with this content, new or changed.
SELECT raw_table, object_key, CASE WHEN known THEN 'changed' ELSE 'new' END AS reason
FROM (SELECT 'feed_pages' AS raw_table, object_key,
       EXISTS (SELECT 1 FROM feed_pages r WHERE r.source_file = l.object_key AND r.raw_movies = l.body) AS skipped,
       EXISTS (SELECT 1 FROM feed_pages r WHERE r.source_file = l.object_key) AS known,
       json_valid(body) AS valid
FROM landing_objects l WHERE regexp_full_match(object_key, 'movie/[0-9]{8}/feed_movie.*\.json', 's') UNION ALL SELECT 'genre_lists' AS raw_table, object_key,
       EXISTS (SELECT 1 FROM genre_lists r WHERE r.source_file = l.object_key AND r.raw_genres = l.body) AS skipped,
       EXISTS (SELECT 1 FROM genre_lists r WHERE r.source_file = l.object_key) AS known,
       json_valid(body) AS valid
FROM landing_objects l WHERE regexp_full_match(object_key, 'references/[0-9]{8}/feed_references_genres.*\.json', 's') UNION ALL SELECT 'language_lists' AS raw_table, object_key,
       EXISTS (SELECT 1 FROM language_lists r WHERE r.source_file = l.object_key AND r.raw_languages = l.body) AS skipped,
       EXISTS (SELECT 1 FROM language_lists r WHERE r.source_file = l.object_key) AS known,
       json_valid(body) AS valid
FROM landing_objects l WHERE regexp_full_match(object_key, 'references/[0-9]{8}/feed_references_languages.*\.json', 's')) WHERE NOT skipped
