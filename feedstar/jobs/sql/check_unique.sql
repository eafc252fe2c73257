-- Feed keys occurring in more than one raw row.
SELECT source_file, count(*) AS occurrences FROM feed_pages WHERE source_file IS NOT NULL
GROUP BY source_file HAVING count(*) > 1
