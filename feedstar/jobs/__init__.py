"""Entry points taking ``(spark, folder)``.

``folder`` holds the raw tables as Parquet files named after them
(``feed_pages``, ``genre_lists``, ``language_lists``, ``landing_objects``).
Jobs that write tables build them in a fresh folder under the session's
shared checkpoint directory and return the result as a DataFrame.
"""
