-- Landed genre lists not yet loaded with this content, valid JSON only.
SELECT body AS raw_genres, object_key AS source_file, sha256(body) AS content_sha, TIMESTAMP '2025-01-29 06:00:00' AS ingestion_ts
FROM landing_objects l
WHERE regexp_full_match(object_key, 'references/[0-9]{8}/feed_references_genres.*\.json', 's')
  AND NOT EXISTS (SELECT 1 FROM genre_lists r WHERE r.source_file = l.object_key AND r.raw_genres = l.body)
  AND json_valid(body)
