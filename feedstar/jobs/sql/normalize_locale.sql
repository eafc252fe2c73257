-- Locale tags in any case or separator form, normalized.
SELECT source_file, raw_tag, lower(replace(raw_tag, '-', '_')) AS normalized, raw_tag = lower(replace(raw_tag, '-', '_')) AS is_canonical
FROM (SELECT DISTINCT source_file, regexp_extract(source_file, 'feed_movie_([A-Za-z]{2}[-_][A-Za-z]{2})_', 1) AS raw_tag
      FROM feed_pages WHERE source_file IS NOT NULL)
WHERE raw_tag <> ''
