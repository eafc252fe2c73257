-- Feed keys loaded more than once, with load and content counts.
SELECT source_file, count(*) AS n_rows, count(DISTINCT ingestion_ts) AS n_loads, count(DISTINCT raw_movies) AS n_contents,
       min(ingestion_ts) AS first_ts, max(ingestion_ts) AS last_ts, count(DISTINCT raw_movies) > 1 AS changed,
       count(*) - count(DISTINCT (raw_movies, ingestion_ts)) AS exact_copies
FROM feed_pages WHERE source_file IS NOT NULL
GROUP BY source_file HAVING count(*) > 1
