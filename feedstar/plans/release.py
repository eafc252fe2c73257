"""Publishing a star schema that passes every data check.

Each model is built from the clean rows of the models before it. Rows that break a check
stay out of it, in the same stored table, with the checks they broke. The finished tables
are then checked again as a whole. Only if all checks pass does one small file name their
versions as the published ones, all seven together; until then readers keep the tables
published before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedstar.operators import incremental
from feedstar.operators.quality import Check, evaluate, failed_checks
from feedstar.plans import models
from feedstar.plans.build import MODEL_TABLES, Warehouse
from feedstar.plans.quality import ACCEPTED_LOCALES, project_checks
from feedstar.sources import tables

FAILED, QUARANTINED = "failed_checks", "quarantined"


class FailedChecksError(RuntimeError):
    """Finished tables break a check, so nothing was published."""


def judge(rows: DataFrame, checks: list[Check], keep: str | None = None) -> DataFrame:
    """Rows with the checks they break and whether they are quarantined.

    Of clean rows that share the columns of a uniqueness check, the one with the
    smallest ``keep`` stays and the others break that check.
    """
    rows = rows.withColumn(FAILED, failed_checks(checks))
    for check in checks if keep else []:
        if check.kind == "unique":
            clean = F.size(FAILED) == 0
            same = Window.partitionBy(clean, check.column, *check.with_columns).orderBy(keep)
            rows = rows.withColumn("_place", F.row_number().over(same)).withColumn(FAILED, F.when(
                clean & (F.col("_place") > 1), F.array(F.lit(f"{check.column} {check.check_name}"))).otherwise(F.col(FAILED))).drop("_place")
    return rows.withColumn(QUARANTINED, F.size(FAILED) > 0)


def _split(stored: DataFrame, quarantined: bool) -> DataFrame:
    rows = stored.where(F.col(QUARANTINED) == quarantined).drop(QUARANTINED)
    return rows if quarantined else rows.drop(FAILED)


def build(spark: SparkSession, raw_feed: DataFrame, raw_genres: DataFrame, raw_languages: DataFrame, wh: Warehouse,
          checks: list[Check]) -> None:
    """Bring the seven tables up to the newest loads, without publishing them."""
    of = {name: [c for c in checks if c.table == name] for name in MODEL_TABLES}

    def clean(name: str) -> DataFrame:
        return _split(wh.read(spark, name), False)

    incremental.append_increment(spark, raw_feed, wh.path("stg_movies"), lambda batch: judge(
        models.stg_movies(batch, with_lineage=True), of["stg_movies"]), partition_by=["load_date", QUARANTINED])
    incremental.append_increment(spark, raw_genres, wh.path("stg_genres"), lambda batch: judge(
        models.stg_genres(batch), of["stg_genres"], "genre_name"), partition_by=[QUARANTINED])
    incremental.append_increment(spark, raw_languages, wh.path("stg_languages"), lambda batch: judge(
        models.stg_languages(batch), of["stg_languages"], "language_name"), partition_by=[QUARANTINED])
    before = clean("snap_genres") if wh.read(spark, "snap_genres") is not None else None
    for name, rows in {
            "snap_genres": lambda: models.snapshot_history(before, clean("stg_genres"), "genre_id", "genre_name"),
            "dim_genres": lambda: models.dim_from_history(clean("snap_genres"), "genre_id", "genre_name"),
            "dim_languages": lambda: models.dim_languages(clean("stg_languages")),
            "fact_movies_genres": lambda: models.fact_movies_genres(clean("stg_movies"))}.items():
        tables.overwrite(judge(rows(), of[name]), wh.path(name), [QUARANTINED])


def published(spark: SparkSession, wh: Warehouse, name: str, quarantined: bool = False) -> DataFrame | None:
    """The published rows of a model, or those kept out of it with their ``failed_checks``; None before the first release."""
    release = tables.current_version(spark, wh.root)
    return release and _split(tables.read_table(spark, wh.path(name), number=release["tables"][name]), quarantined)


def publish(spark: SparkSession, raw_feed: DataFrame, raw_genres: DataFrame, raw_languages: DataFrame, wh: Warehouse,
            accepted_locales: Sequence[str] = ACCEPTED_LOCALES) -> DataFrame:
    """Build, check and publish the seven models; returns (table_name, n_published, n_quarantined).

    Raises :class:`FailedChecksError`, and publishes nothing, if a finished table still breaks a check.
    """
    checks = [c for c in project_checks(accepted_locales) if c.table in MODEL_TABLES]
    release = tables.current_version(spark, wh.root)
    build(spark, raw_feed, raw_genres, raw_languages, wh, checks)
    numbers = {name: tables.current_version(spark, wh.path(name))["number"] for name in MODEL_TABLES}
    stored = {name: tables.read_table(spark, wh.path(name), number=n) for name, n in numbers.items()}
    broken = evaluate(spark, {name: _split(rows, False) for name, rows in stored.items()}, checks).where("not passed").collect()
    if broken:
        raise FailedChecksError("; ".join(f"{r.table_name}.{r.column_name} {r.check_name}: {r.failures} failures" for r in broken))
    tables.commit_version(spark, wh.root, {"tables": numbers}, release)
    counts = None
    for name, rows in stored.items():
        one = rows.agg(F.count_if(~F.col(QUARANTINED)).alias("n_published"), F.count_if(QUARANTINED).alias("n_quarantined"))
        one = one.select(F.lit(name).alias("table_name"), "n_published", "n_quarantined")
        counts = counts.unionByName(one) if counts is not None else one
    return counts
