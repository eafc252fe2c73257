-- Lookup objects with their parsed name and date and the key the loads look for.
SELECT object_key, ref_name, ref_date, expected_key, object_key = expected_key AS well_placed
FROM (SELECT object_key, ref_name, ref_date,
             'references/' || strftime(ref_date, '%Y%m%d') || '/feed_references_' || ref_name || '_' || strftime(ref_date, '%Y%m%d') || '.json' AS expected_key
      FROM (SELECT object_key,
                   CASE WHEN regexp_matches(name, '^feed_references_(.*?)_([0-9]{8})') THEN regexp_extract(name, '^feed_references_(.*?)_([0-9]{8})', 1) END AS ref_name,
                   CAST(try_strptime(nullif(regexp_extract(name, '^feed_references_(.*?)_([0-9]{8})', 2), ''), '%Y%m%d') AS DATE) AS ref_date
            FROM (SELECT object_key, regexp_extract(object_key, '([^/]*)$', 1) AS name FROM landing_objects)
            WHERE starts_with(name, 'feed_references_')))
