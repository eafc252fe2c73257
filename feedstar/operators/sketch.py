"""Approximate aggregates for dashboards over the full history.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) are mergeable sketches: each task builds a
small summary and only summaries are shuffled, so the cost per group is
fixed however many rows the group holds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.plans.analytics import with_genre


def approx_distinct(df: DataFrame, keys: list[str], column: str, rsd: float = 0.01, out: str = "estimate") -> DataFrame:
    """Estimated distinct ``column`` per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).cast("double").alias(out))


def approx_quantiles(df: DataFrame, keys: list[str], column: str, probabilities: list[float],
                     names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of ``column`` per group.

    Each quantile is a value of the group whose rank is within ``n / accuracy``
    of the exact quantile's rank.
    """
    q = F.percentile_approx(column, probabilities, accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def approx_distinct_movies(stg: DataFrame) -> DataFrame:
    """Estimated distinct movies per (ranking date, locale)."""
    s = stg.where(F.col("file_ranking_date").isNotNull() & F.col("file_locale").isNotNull()
                  & F.col("movie_id").isNotNull())
    return approx_distinct(s, ["file_ranking_date", "file_locale"], "movie_id", out="movies_est")


def approx_popularity_quantiles(stg: DataFrame) -> DataFrame:
    """Per genre: entries with a popularity and its estimated median, 90th and 99th percentile."""
    s = with_genre(stg.where(F.col("popularity").isNotNull()))
    return approx_quantiles(s, ["genre_id"], "popularity", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def frequent_items(df: DataFrame, column: str, min_share: float, out: str = "share_est") -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of the non-null rows, with their share.

    Counts are exact (a partial aggregate per value). The total is a scalar
    subquery over those counts, which are kept so the input is read once;
    no global window gathers the groups into one task.
    """
    rows = df.where(F.col(column).isNotNull())
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).persist(StorageLevel.MEMORY_AND_DISK)
    total = counts.agg(F.sum("_n")).scalar()
    return (counts.withColumn(out, F.col("_n") / total).where(F.col(out) >= min_share)
            .select(column, out))


def frequent_movies(stg: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Movies holding at least ``min_share`` of staged entries."""
    return frequent_items(stg, "movie_id", min_share)
