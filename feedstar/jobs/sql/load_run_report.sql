-- Per raw table: matched, skipped, rejected and loaded landed objects.
SELECT t.raw_table, count(c.object_key) AS matched, count(*) FILTER (WHERE c.skipped) AS skipped,
       count(*) FILTER (WHERE NOT c.skipped AND NOT c.valid) AS rejected,
       count(*) FILTER (WHERE NOT c.skipped AND c.valid) AS loaded
FROM (VALUES ('feed_pages'), ('genre_lists'), ('language_lists')) t(raw_table)
LEFT JOIN (SELECT 'feed_pages' AS raw_table, object_key,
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
FROM landing_objects l WHERE regexp_full_match(object_key, 'references/[0-9]{8}/feed_references_languages.*\.json', 's')) c ON c.raw_table = t.raw_table
GROUP BY t.raw_table
