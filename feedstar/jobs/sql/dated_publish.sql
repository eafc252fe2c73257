-- One-folder-deep landed objects with their dated key, or rejected without a date.
SELECT object_key,
       CASE WHEN d <> '' THEN split_part(object_key, '/', 1) || '/' || d || '/' || split_part(object_key, '/', 2) END AS published_key,
       CASE WHEN d <> '' THEN 'published' ELSE 'rejected' END AS status
FROM (SELECT object_key, regexp_extract(split_part(object_key, '/', 2), '([0-9]{8})', 1) AS d
      FROM landing_objects WHERE regexp_full_match(object_key, '[^/]+/[^/]+'))
