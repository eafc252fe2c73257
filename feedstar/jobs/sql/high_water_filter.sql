-- Raw feed rows loaded strictly after 2025-01-20 00:00:00.
SELECT raw_movies, source_file, ingestion_ts FROM feed_pages WHERE ingestion_ts > TIMESTAMP '2025-01-20 00:00:00'
