"""The project's 27 data checks over the raw tables and the built models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.operators.quality import Check, evaluate

ACCEPTED_LOCALES = ("pt_br", "en_us")


def project_checks(accepted_locales: Sequence[str] = ACCEPTED_LOCALES) -> list[Check]:
    """20 not-NULL, 5 uniqueness, 1 range and 1 accepted-values check."""
    nn = [("feed_pages", "raw_movies"), ("feed_pages", "source_file"), ("feed_pages", "ingestion_ts"),
          ("genre_lists", "raw_genres"), ("genre_lists", "ingestion_ts"),
          ("language_lists", "raw_languages"), ("language_lists", "ingestion_ts"),
          ("stg_movies", "movie_id"), ("stg_genres", "genre_id"), ("stg_genres", "genre_name"),
          ("stg_languages", "language_iso_code"), ("stg_languages", "language_name"),
          ("snap_genres", "genre_id"), ("snap_genres", "genre_name"),
          ("dim_genres", "genre_id"), ("dim_languages", "language_iso_code"),
          ("fact_movies_genres", "movie_id"), ("fact_movies_genres", "language_code"),
          ("fact_movies_genres", "file_locale"), ("fact_movies_genres", "genre_id")]
    checks = [Check(t, c, "not_null") for t, c in nn]
    checks += [
        Check("stg_genres", "genre_id", "unique", with_columns=("ingestion_ts",)),
        Check("stg_languages", "language_iso_code", "unique", with_columns=("ingestion_ts",)),
        Check("snap_genres", "genre_id", "unique", where="valid_to IS NULL"),
        Check("dim_genres", "genre_id", "unique"),
        Check("dim_languages", "language_iso_code", "unique"),
        Check("stg_movies", "vote_average", "between", lo=0, hi=10),
        Check("fact_movies_genres", "file_locale", "accepted_values", values=tuple(accepted_locales)),
    ]
    return checks


def quality_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Evaluate every project check over ``tables`` (raw tables and models by name)."""
    return evaluate(spark, tables, project_checks())


def violations(stg: DataFrame) -> DataFrame:
    """Staged entries breaking a staging check, one row per (entry, reason)."""
    cols = ["movie_id", "title", "vote_average", "file_locale", "file_ranking_date", "ingestion_ts"]
    null_id = stg.where(F.col("movie_id").isNull()).select(F.lit("movie_id_null").alias("reason"), *cols)
    out_of_range = stg.where(F.col("vote_average").isNotNull() & ~F.col("vote_average").between(0, 10)).select(
        F.lit("vote_average_range").alias("reason"), *cols)
    return null_id.unionByName(out_of_range)
