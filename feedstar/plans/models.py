"""The star-schema models: raw tables -> staging -> history -> dimensions and fact.

Each model is a pure DataFrame function; :mod:`feedstar.plans.build` decides
where and how (append, snapshot, overwrite) the results are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.functions import paths as P
from feedstar.operators import flatten, history

STG_MOVIES_COLUMNS = ["movie_id", "title", "original_title", "overview", "release_date", "language_code",
                      "popularity", "vote_average", "vote_count", "genre_ids", "file_locale",
                      "file_ranking_date", "ingestion_ts"]
FACT_COLUMNS = ["movie_id", "title", "release_date", "language_code", "file_locale", "popularity",
                "vote_average", "vote_count", "genre_id"]
SNAP_COLUMNS = ["snapshot_ts", "scd_id", "valid_from", "valid_to"]

# Staging is stored with two extra columns: the page's file key (lineage for
# audits) and the load day, the partition column that lets a backfill replace
# single days.
STG_MOVIES_STORED = STG_MOVIES_COLUMNS + ["source_file", "load_date"]


def stg_movies(raw: DataFrame, prefix: str = P.DEFAULT_PREFIX, with_lineage: bool = False) -> DataFrame:
    """One typed row per feed entry (object element of ``results``), no deduplication.

    ``with_lineage`` adds the stored-only columns ``source_file`` and ``load_date``.
    """
    pages = flatten.feed_entries(flatten.spread(raw), prefix=prefix)
    typed = flatten.typed_entries(pages, ["source_file", "ingestion_ts"])
    cols = list(STG_MOVIES_COLUMNS)
    if with_lineage:
        typed = typed.withColumn("load_date", F.to_date("ingestion_ts"))
        cols += ["source_file", "load_date"]
    return typed.select(*cols)


def latest_feed_entries(raw: DataFrame, prefix: str = P.DEFAULT_PREFIX) -> DataFrame:
    """Entries of each file key's latest loaded document, typed as staging, with page and pos.

    ``overview`` is kept too, for the localization analyses.
    """
    from feedstar.operators.reload import latest_documents
    entries = flatten.feed_entries(latest_documents(raw), prefix=prefix)
    typed = flatten.typed_entries(entries, ["source_file", "page", "pos", "ingestion_ts"])
    return typed.select("source_file", "page", "pos", *[c for c in LATEST_ENTRY_COLUMNS[3:]], "overview")


LATEST_ENTRY_COLUMNS = ["source_file", "page", "pos", "movie_id", "title", "original_title", "release_date",
                        "language_code", "popularity", "vote_average", "vote_count", "genre_ids",
                        "file_locale", "file_ranking_date", "ingestion_ts"]


def fact_movies_genres(stg: DataFrame) -> DataFrame:
    """One row per staged entry and genre id (repeats kept; empty or NULL lists give none)."""
    return stg.select("movie_id", "title", "release_date", "language_code", "file_locale", "popularity",
                      "vote_average", "vote_count", F.explode("genre_ids").alias("genre_id"))


def stg_genres(raw: DataFrame) -> DataFrame:
    """Distinct (genre_id, genre_name, ingestion_ts) of the genre lists in ``raw``."""
    return flatten.flatten_genre_list(raw).select("genre_id", "genre_name", "ingestion_ts").distinct()


def stg_languages(raw: DataFrame) -> DataFrame:
    """Distinct (language_iso_code, language_name, ingestion_ts) of root-array language lists."""
    return (flatten.flatten_language_list(raw)
            .select(F.col("iso_639_1").alias("language_iso_code"),
                    F.col("english_name").alias("language_name"), "ingestion_ts")
            .distinct())


def latest_seen(raw_genres: DataFrame) -> DataFrame:
    """Per distinct (genre_id, genre_name): first and last load time and number of loads."""
    return (flatten.flatten_genre_list(raw_genres)
            .groupBy("genre_id", "genre_name")
            .agg(F.min("ingestion_ts").alias("first_seen_ts"), F.max("ingestion_ts").alias("last_seen_ts"),
                 F.count_distinct("ingestion_ts").alias("n_loads")))


def snapshot_history(previous: DataFrame | None, staged: DataFrame, key: str, value: str,
                     run_times: DataFrame | None = None) -> DataFrame:
    """Type-2 history after one snapshot run per load time, continuing ``previous``.

    ``run_times`` (a frame of ``ingestion_ts``) limits the runs; by default every
    staged batch is a run. Each run's source value for a key is the smallest
    value of the key's rows in that batch, NULL last.
    """
    source = history.resolve_source(staged, key, value, "ingestion_ts")
    if run_times is not None:
        source = source.join(run_times.select("ingestion_ts").distinct(), "ingestion_ts", "left_semi")
    return history.replay(previous, source, key, value, "ingestion_ts")


def dim_from_history(snap: DataFrame, key: str, value: str) -> DataFrame:
    """Open versions of a history: one row per key."""
    return history.current(snap, key, value)


def dim_languages(stg: DataFrame) -> DataFrame:
    """Latest staged name per non-null code; ties at the latest load: smallest name, NULL last."""
    w = Window.partitionBy("language_iso_code").orderBy(F.col("ingestion_ts").desc(),
                                                        F.col("language_name").asc_nulls_last())
    return (stg.where(F.col("language_iso_code").isNotNull())
            .withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
            .select("language_iso_code", "language_name"))


def history_changes(snap: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: versions, changes, first validity, current value and distinct values."""
    return snap.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_versions"),
        (F.count(F.lit(1)) - 1).alias("n_changes"),
        F.min("valid_from").alias("first_seen"),
        F.first(F.when(F.col("valid_to").isNull(), F.col(value)), ignorenulls=True).alias("current_name"),
        F.count_distinct(value).alias("distinct_names"))


def list_diff(items: DataFrame, loads: DataFrame, key: str, value: str, ts: str = "ingestion_ts") -> DataFrame:
    """Per load, keys added, removed or renamed since the previous load.

    ``items`` has (ts, key, value) elements, ``loads`` every load's ``ts``
    (a load with no elements has an empty list). Per load and key the value
    is the smallest, NULL last. The load sequence is tiny (one row per load),
    so numbering it in one ordered window is cheap.
    """
    seq = loads.select(ts).distinct().withColumn("_prev", F.lag(ts).over(Window.orderBy(ts)))
    per_load = (items.where(F.col(key).isNotNull()).groupBy(ts, key)
                .agg(F.min(value).alias("_name"), F.lit(True).alias("_here")))
    cur = per_load.join(seq, ts).select(ts, "_prev", key, F.col("_name").alias("new_name"),
                                        F.col("_here").alias("_now"))
    before = (per_load.withColumnRenamed(ts, "_prev").join(seq, "_prev")
              .select(ts, "_prev", key, F.col("_name").alias("old_name"), F.col("_here").alias("_was")))
    both = cur.join(before, [ts, "_prev", key], "full_outer").where(F.col("_prev").isNotNull())
    now, was = F.col("_now").isNotNull(), F.col("_was").isNotNull()
    change = (F.when(now & ~was, "added").when(was & ~now, "removed")
              .when(~F.col("old_name").eqNullSafe(F.col("new_name")), "renamed"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(ts, key, "change",
                    F.when(F.col("change") != "added", F.col("old_name")).alias("old_name"),
                    F.when(F.col("change") != "removed", F.col("new_name")).alias("new_name")))


def star_enrich(fact: DataFrame, dim_genres: DataFrame, dim_languages: DataFrame) -> DataFrame:
    """Fact rows with ``genre_name`` and ``language_name``; every fact row is kept."""
    from feedstar.operators.lookup import add_names
    out = add_names(fact, dim_genres, "genre_id", "genre_id", "genre_name")
    out = add_names(out, dim_languages, "language_code", "language_iso_code", "language_name")
    return out.select(*FACT_COLUMNS, "genre_name", "language_name")


UPSERT_COLUMNS = ["movie_id", "original_title", "release_date", "language_code", "vote_average", "vote_count",
                  "popularity", "last_locale", "last_ranking_date", "last_ingestion_ts", "n_loads"]


def latest_movie_order() -> list:
    """Newest load first, then latest ranking date, smallest locale, most votes, smallest title."""
    return [F.col("last_ingestion_ts").desc(), F.col("last_ranking_date").desc_nulls_last(),
            F.col("last_locale").asc_nulls_last(), F.col("vote_count").desc_nulls_last(),
            F.col("title").asc_nulls_last()]


def movie_rows(stg: DataFrame) -> DataFrame:
    """Staged entries shaped as rows of the current-movie table."""
    return stg.select("movie_id", "original_title", "release_date", "language_code", "vote_average",
                      "vote_count", "popularity", F.col("file_locale").alias("last_locale"),
                      F.col("file_ranking_date").alias("last_ranking_date"),
                      F.col("ingestion_ts").alias("last_ingestion_ts"), "title")


def upsert_latest_movies(spark, stg: DataFrame, path: str) -> None:
    """Merge staged entries into the current-movie table at ``path`` (keyed by movie_id)."""
    from feedstar.operators import upsert
    upsert.upsert(spark, movie_rows(stg), path, "movie_id", latest_movie_order(), ts="last_ingestion_ts")
