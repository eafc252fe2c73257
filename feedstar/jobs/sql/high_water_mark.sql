-- Newest load time of each raw table with row counts.
SELECT 'feed_pages' AS table_name, max(ingestion_ts) AS mark, count(*) AS n_rows,
       count(*) FILTER (WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM feed_pages)) AS n_at_mark FROM feed_pages
UNION ALL
SELECT 'genre_lists', max(ingestion_ts), count(*),
       count(*) FILTER (WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM genre_lists)) FROM genre_lists
UNION ALL
SELECT 'language_lists', max(ingestion_ts), count(*),
       count(*) FILTER (WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM language_lists)) FROM language_lists
