-- Landed feed pages not yet loaded with this content, valid JSON only, at the run time.
SELECT body AS raw_movies, object_key AS source_file, sha256(body) AS content_sha, TIMESTAMP '2025-01-29 06:00:00' AS ingestion_ts
FROM landing_objects l
WHERE regexp_full_match(object_key, 'movie/[0-9]{8}/feed_movie.*\.json', 's')
  AND NOT EXISTS (SELECT 1 FROM feed_pages r WHERE r.source_file = l.object_key AND r.raw_movies = l.body)
  AND json_valid(body)
