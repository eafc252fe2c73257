-- Landed objects routed to raw tables by whole-key patterns.
SELECT 'feed_pages' AS raw_table, object_key FROM landing_objects WHERE regexp_full_match(object_key, 'movie/[0-9]{8}/feed_movie.*\.json', 's')
UNION ALL SELECT 'genre_lists', object_key FROM landing_objects WHERE regexp_full_match(object_key, 'references/[0-9]{8}/feed_references_genres.*\.json', 's')
UNION ALL SELECT 'language_lists', object_key FROM landing_objects WHERE regexp_full_match(object_key, 'references/[0-9]{8}/feed_references_languages.*\.json', 's')
