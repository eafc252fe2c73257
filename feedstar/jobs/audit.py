"""Entry points for raw-feed audits and data-quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedstar.jobs.common import built_warehouse, feed, fresh_warehouse
from feedstar.operators import quality as Q
from feedstar.plans import audit, build, ingest, models
from feedstar.plans import quality as QP
from feedstar.sources import tables


def reload_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Feed keys loaded more than once, with load and content counts."""
    return audit.reload_audit(feed(spark, folder))


def late_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files loaded on a later day than their ranking date."""
    return audit.late_loads(feed(spark, folder))


def feed_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Files, entries, short files and greatest page per ranking date and locale."""
    return audit.feed_completeness(feed(spark, folder))


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Entry keys and JSON types seen in the feed, with counts of entries lacking each key."""
    return audit.feed_schema_drift(feed(spark, folder))


def strict_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Entry values a strict typed read would reject."""
    return audit.strict_cast_failures(feed(spark, folder))


def normalize_locale(spark: SparkSession, folder: str) -> DataFrame:
    """Locale tags in feed keys in any case or separator form, normalized."""
    return audit.normalize_locale(feed(spark, folder))


def landing_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed key rebuilt from its locale, date and page, and whether it matches."""
    return audit.landing_name(feed(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every staged column."""
    return Q.null_counts(models.stg_movies(feed(spark, folder)))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Feed keys that occur in more than one raw row."""
    return Q.duplicate_values(feed(spark, folder), Q.Check("feed_pages", "source_file", "unique"))


def check_between(spark: SparkSession, folder: str) -> DataFrame:
    """Staged vote averages checked against [0, 10]."""
    return Q.range_summary(models.stg_movies(feed(spark, folder)), "vote_average", 0, 10)


def check_accepted_values(spark: SparkSession, folder: str, accepted: Sequence[str] = QP.ACCEPTED_LOCALES) -> DataFrame:
    """Staged locales outside the accepted set, with row counts."""
    return Q.values_outside(models.stg_movies(feed(spark, folder)), "file_locale", list(accepted))


def stg_movies_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the feed, then write the violating rows to a quarantine table and return them."""
    wh = fresh_warehouse(spark, "violations")
    build.build_stg_movies(spark, feed(spark, folder), wh)
    tables.overwrite(QP.violations(wh.read(spark, "stg_movies")), wh.path("stg_movies_quarantine"))
    return wh.read(spark, "stg_movies_quarantine")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 27 data checks over the raw tables and freshly built models."""
    wh = built_warehouse(spark, folder, "quality")
    store = ingest.RawStore(wh.root, base=folder)
    return QP.quality_report(spark, ingest.model_tables(spark, store, wh))
