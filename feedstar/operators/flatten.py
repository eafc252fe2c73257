"""Lateral flattening of JSON documents into rows.

Each document is parsed once; arrays are exploded with ``posexplode`` (a
``Generate`` node in the same codegen stage as the scan, with no shuffle). An
empty, NULL, missing or non-array value yields no rows, as an inner lateral
flatten does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.functions import json as J
from feedstar.functions import paths as P

DOC = "_doc"
ELEMENT = "_element"


def explode_array(df: DataFrame, text_col: str, path: str, keep: list[str]) -> DataFrame:
    """One row per element of the array at ``path`` of each row's document.

    Returns ``keep`` columns, ``pos`` (0-based int) and ``_element`` (VARIANT).
    """
    parsed = df.select(*keep, J.parse(text_col).alias(DOC))
    return parsed.select(*keep, F.posexplode(J.get_array(F.col(DOC), path)).alias("pos", ELEMENT))


def feed_entries(raw: DataFrame, text_col: str = "raw_movies", prefix: str = P.DEFAULT_PREFIX) -> DataFrame:
    """Entries of feed pages: lineage, the page key, locale and date from the key, ``pos`` and the element.

    Key parsing is evaluated once per page, before the explode. The page
    number travels through the generator, zipped with each element, so a
    filter on it stays above the explode instead of being pushed beneath
    it, where the optimizer would re-parse the document inside the filter.
    """
    key = F.col("source_file")
    parsed = raw.select("source_file", "ingestion_ts", J.parse(text_col).alias(DOC),
                        P.path_locale(key, prefix).alias("file_locale"), P.path_date(key).alias("file_ranking_date"))
    results = J.get_array(F.col(DOC), "$.results")
    page = J.get_long(F.col(DOC), "$.page")
    zipped = F.arrays_zip(results, F.array_repeat(page, F.size(results)))
    exploded = parsed.select("source_file", "ingestion_ts", "file_locale", "file_ranking_date",
                             F.posexplode(zipped).alias("pos", "_pair"))
    return exploded.select("source_file", "ingestion_ts", F.col("_pair").getField("1").alias("page"),
                           "file_locale", "file_ranking_date", "pos",
                           F.col("_pair").getField("0").alias(ELEMENT))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer splits than cores.

    A few large files with few row groups would otherwise parse in a handful
    of tasks; an input already split wider than the cluster is left alone, so
    at scale this adds no shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def flatten_feed_entries(raw: DataFrame) -> DataFrame:
    """source_file, ingestion_ts, page, pos and the entry's integral ``id`` as movie_id."""
    e = feed_entries(raw)
    return e.select("source_file", "ingestion_ts", "page", "pos",
                    J.get_long(F.col(ELEMENT), "$.id").alias("movie_id"))


# Typed fields of a feed entry: output name -> (JSON path, kind).
ENTRY_FIELDS = {
    "movie_id": ("$.id", "long"),
    "title": ("$.title", "string"),
    "original_title": ("$.original_title", "string"),
    "overview": ("$.overview", "string"),
    "release_date": ("$.release_date", "date"),
    "language_code": ("$.original_language", "string"),
    "popularity": ("$.popularity", "double"),
    "vote_average": ("$.vote_average", "double"),
    "vote_count": ("$.vote_count", "long"),
    "genre_ids": ("$.genre_ids", "long_array"),
}


def typed_entries(entries: DataFrame, keep: list[str]) -> DataFrame:
    """Object entries (from :func:`feed_entries`) typed as the staging model.

    Non-object elements are skipped. ``keep`` columns are carried before the
    typed ones; locale and ranking date come from :func:`feed_entries`.
    """
    objects = entries.where(J.is_object(F.col(ELEMENT)))
    carried = list(dict.fromkeys([*keep, "file_locale", "file_ranking_date"]))
    out = J.read_fields(objects, ELEMENT, ENTRY_FIELDS, carried)
    return out.select(*keep, *ENTRY_FIELDS, "file_locale", "file_ranking_date")


def flatten_genre_list(raw: DataFrame, text_col: str = "raw_genres") -> DataFrame:
    """One row per element of ``genres``: source_file, ingestion_ts, pos, genre_id, genre_name."""
    e = explode_array(raw, text_col, "$.genres", ["source_file", "ingestion_ts"])
    el = F.col(ELEMENT)
    return e.select("source_file", "ingestion_ts", "pos",
                    J.get_long(el, "$.id").alias("genre_id"),
                    J.get_string(el, "$.name").alias("genre_name"))


def flatten_language_list(raw: DataFrame, text_col: str = "raw_languages") -> DataFrame:
    """One row per element of a root-array document; other documents give no rows."""
    e = explode_array(raw, text_col, "$", ["source_file", "ingestion_ts"])
    el = F.col(ELEMENT)
    return e.select("source_file", "ingestion_ts", "pos",
                    J.get_string(el, "$.iso_639_1").alias("iso_639_1"),
                    J.get_string(el, "$.english_name").alias("english_name"),
                    J.get_string(el, "$.name").alias("native_name"))
