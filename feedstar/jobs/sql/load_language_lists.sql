-- Landed language lists not yet loaded with this content, valid JSON only.
SELECT body AS raw_languages, object_key AS source_file, sha256(body) AS content_sha, TIMESTAMP '2025-01-29 06:00:00' AS ingestion_ts
FROM landing_objects l
WHERE regexp_full_match(object_key, 'references/[0-9]{8}/feed_references_languages.*\.json', 's')
  AND NOT EXISTS (SELECT 1 FROM language_lists r WHERE r.source_file = l.object_key AND r.raw_languages = l.body)
  AND json_valid(body)
