"""The landing bucket: listing, routing, load-once ingestion and file writes.

A landing listing is a DataFrame of ``object_key`` (bucket-relative),
``last_modified``, ``size_bytes`` and ``body`` (the file's text). It can be
read from a folder with :func:`list_folder` or come from a catalogue table.

Loads route objects to raw tables by whole-key regular expressions, skip an
object when its raw table already holds the same key with the same content,
quarantine bodies that are not exactly one JSON document and append the rest
with the run's load time, the key and the body's SHA-256. Content is
compared by hash, so neither side's text is shuffled for the comparison; a
stored ``content_sha`` column on the raw table is used when present.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.functions import json as J
from feedstar.functions import paths as P
from feedstar.sources import tables

# Whole-key patterns routing landed files to raw tables ('.' also matches '/').
LOAD_PATTERNS = {
    "feed_pages": r"movie/[0-9]{8}/feed_movie.*\.json",
    "genre_lists": r"references/[0-9]{8}/feed_references_genres.*\.json",
    "language_lists": r"references/[0-9]{8}/feed_references_languages.*\.json",
}
TEXT_COLUMN = {"feed_pages": "raw_movies", "genre_lists": "raw_genres", "language_lists": "raw_languages"}


def whole_match(key: Column, pattern: str) -> Column:
    """True when ``pattern`` matches the entire key (case-sensitive, dot-all)."""
    return key.rlike(rf"(?s)\A(?:{pattern})\z")


def content_sha(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text, 256)


def list_folder(spark: SparkSession, base: str, from_day: str | None = None) -> DataFrame:
    """Listing of every file under ``base`` with keys relative to it.

    With ``from_day`` (yyyyMMdd) only files in folders ``{kind}/{yyyyMMdd}`` of that day or
    later are listed, so a daily load does not read what landed long ago.
    Spark's file sources treat names starting with ``_`` or ``.`` as hidden,
    so commit markers such as ``_SUCCESS`` and in-flight ``.tmp`` files are
    not listed; neither is data.
    """
    paths = [base] if from_day is None else tables.dated_folders(spark, base, from_day)
    if not paths:
        return spark.createDataFrame([], "object_key string, last_modified timestamp_ntz, size_bytes bigint, body string")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select("path", "modificationTime", "length", "content"))
    prefix = base.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _regex_escape(prefix.split("://")[-1].lstrip("/")), "")
    return files.select(rel.alias("object_key"),
                        F.to_timestamp_ntz(F.date_format("modificationTime", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
                        .alias("last_modified"),
                        F.col("length").alias("size_bytes"),
                        F.col("content").cast("string").alias("body"))


def _regex_escape(text: str) -> str:
    import re
    return re.escape(text)


def path_pattern_scan(listing: DataFrame, patterns: dict[str, str] | None = None) -> DataFrame:
    """(raw_table, object_key) for each object whose whole key matches a table's pattern."""
    parts = [listing.where(whole_match(F.col("object_key"), pat))
             .select(F.lit(table).alias("raw_table"), "object_key")
             for table, pat in (patterns or LOAD_PATTERNS).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loaded_keys(raw: DataFrame, text_col: str, *others: str) -> DataFrame:
    """(source_file, content_sha) of a raw table's rows; without a text column every hash must be stored."""
    # A stored hash is used when present; rows loaded without one are hashed here.
    if text_col not in raw.columns:
        return raw.where(F.col("source_file").isNotNull()).select("source_file", "content_sha", *others)
    sha = content_sha(F.col(text_col))
    if "content_sha" in raw.columns:
        sha = F.coalesce(F.col("content_sha"), sha)
    return raw.where(F.col("source_file").isNotNull()).select("source_file", sha.alias("content_sha"), *others)


def classify(listing: DataFrame, raw: DataFrame, table: str, pattern: str | None = None) -> DataFrame:
    """Matching objects with ``status`` 'skipped', 'rejected' or 'load' and ``reason`` 'new'/'changed'.

    Columns: object_key, body (of objects to load), content_sha, status, reason, problem. Only raw
    rows whose key is among the matching objects are hashed (a semi-join on
    the listing's keys comes first), so a daily run touches the history of
    the keys it lands, not the whole raw table.
    """
    pat = pattern or LOAD_PATTERNS[table]
    text_col = TEXT_COLUMN[table]
    matched = (listing.where(whole_match(F.col("object_key"), pat))
               .select("object_key", "body", content_sha(F.col("body")).alias("content_sha")))
    keys = matched.select(F.col("object_key").alias("source_file"))
    # The listing's keys are few next to the raw history: broadcast them (size checked) so the
    # raw table is filtered in place, without shuffling it by key.
    from feedstar.operators.lookup import lookup_join
    have = loaded_keys(lookup_join(raw, keys, "source_file", "left_semi"), text_col)
    same = have.distinct().withColumn("_same", F.lit(True))
    known = have.select("source_file").distinct().withColumn("_known", F.lit(True))
    joined = (matched
              .join(same, (matched.object_key == same.source_file) & (matched.content_sha == same.content_sha), "left")
              .drop(same.source_file).drop(same.content_sha)
              .join(known, matched.object_key == known.source_file, "left").drop("source_file"))
    problem = J.document_problem(F.col("body"))
    status = (F.when(F.col("_same"), "skipped").when(problem.isNotNull(), "rejected").otherwise("load"))
    return joined.select("object_key", F.when(status == "load", F.col("body")).alias("body"), "content_sha", status.alias("status"),
                         F.when(F.col("_known"), "changed").otherwise("new").alias("reason"),
                         F.when(~F.coalesce(F.col("_same"), F.lit(False)), problem).alias("problem"))


def load_once(listing: DataFrame, raws: dict[str, DataFrame]) -> DataFrame:
    """(raw_table, object_key, reason) for matching objects not yet loaded with this content."""
    parts = [classify(listing, raw, table).where(F.col("status") != "skipped")
             .select(F.lit(table).alias("raw_table"), "object_key", "reason")
             for table, raw in raws.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rows_to_load(classified: DataFrame, table: str, run_ts: Column) -> DataFrame:
    """Raw-table rows for the objects a load takes, with ``load_date`` to partition by."""
    return (classified.where(F.col("status") == "load")
            .select(F.col("body").alias(TEXT_COLUMN[table]), F.col("object_key").alias("source_file"),
                    "content_sha", run_ts.cast("timestamp_ntz").alias("ingestion_ts"),
                    F.to_date(run_ts.cast("timestamp_ntz")).alias("load_date")))


def report(classified: DataFrame, table_names: list[str]) -> DataFrame:
    """Per raw table (every name listed, zeros included): matched, skipped, rejected, loaded."""
    spark = classified.sparkSession
    names = spark.createDataFrame([(n, i) for i, n in enumerate(table_names)], "raw_table string, _order int")
    counts = classified.groupBy("raw_table").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.count_if(F.col("status") == "load").alias("loaded"))
    out = names.join(counts, "raw_table", "left").orderBy("_order")
    return out.select("raw_table", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("matched", "skipped", "rejected", "loaded")])


def document_scan(listing: DataFrame) -> DataFrame:
    """Per ``.json`` object: the JSON type of its single document and its item count."""
    j = listing.where(F.col("object_key").endswith(".json"))
    return j.select("object_key", J.root_kind(F.col("body")).alias("json_type"),
                    J.root_items(F.col("body")).alias("n_items"))


def malformed_files(listing: DataFrame) -> DataFrame:
    """``.json`` objects whose body is not exactly one JSON document, with the problem."""
    j = listing.where(F.col("object_key").endswith(".json"))
    return (j.select("object_key", J.document_problem(F.col("body")).alias("problem"), "size_bytes")
            .where(F.col("problem").isNotNull()))


def reference_landing_keys(listing: DataFrame, prefix: str = P.DEFAULT_PREFIX) -> DataFrame:
    """Lookup objects by name: parsed list name and date, expected key, and whether it sits there.

    ``well_placed`` is NULL when no expected key can be built.
    """
    name = P.file_name(F.col("object_key"))
    lead = f"{prefix}_references_"
    pattern = f"^{lead}(.*?)_([0-9]{{8}})"
    ref_name = P.first_group(name, pattern)
    ref_date = F.try_to_date(F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 2)), "yyyyMMdd")
    expected = P.reference_key(ref_name, ref_date, prefix)
    return (listing.where(name.startswith(lead))
            .select("object_key", ref_name.alias("ref_name"), ref_date.alias("ref_date"),
                    expected.alias("expected_key"),
                    (F.col("object_key") == expected).alias("well_placed")))


def open_address(root: str):
    """The file system and path of a full URI, on an executor. Hadoop's names of a store are understood too."""
    from pyarrow import fs as pafs

    filesystem, base = pafs.FileSystem.from_uri(arrow_address(root))
    return filesystem, base.rstrip("/")


def arrow_address(root: str) -> str:
    """``root`` with the scheme that ``pyarrow.fs`` uses for the same store."""
    scheme, found, rest = root.partition("://")
    names = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}
    return f"{names.get(scheme, scheme)}://{rest}" if found else root


@dataclass(frozen=True)
class FileStager:
    """Writes (key, text) rows as files in a hidden folder under ``root``."""

    root: str
    staging: str

    def __call__(self, batches):
        import pandas as pd

        filesystem, base = open_address(self.root)
        for batch in batches:
            sizes = []
            for key, text in zip(batch["key"], batch["text"]):
                data = text.encode("utf-8")
                target = f"{base}/{self.staging}/{key}"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(target) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({"key": batch["key"], "written_bytes": pd.Series(sizes, dtype="int64")})


@dataclass(frozen=True)
class FilePublisher(FileStager):
    """Moves staged files to their keys. A task that runs again finds its files moved and leaves them."""

    def __call__(self, batches):
        from pyarrow import fs as pafs

        filesystem, base = open_address(self.root)
        for batch in batches:
            for key in batch["key"]:
                staged, target = f"{base}/{self.staging}/{key}", f"{base}/{key}"
                if filesystem.get_file_info(staged).type != pafs.FileType.NotFound:
                    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    filesystem.move(staged, target)
            yield batch


def write_files(files: DataFrame, root: str, key: str = "key", text: str = "text") -> DataFrame:
    """Write each (key, text) row to ``{root}/{key}``; returns (key, written_bytes) once written.

    All files are first written to a hidden folder, then moved into place. If a row fails,
    nothing is published and the hidden folder is removed. Both steps run on the executors.
    """
    from feedstar.session import ship_package
    spark = files.sparkSession
    ship_package(spark)
    root, staging = tables.qualified(spark, root), f".staging-{uuid.uuid4().hex}"
    rows, schema = files.select(F.col(key).alias("key"), F.col(text).alias("text")), "key string, written_bytes bigint"
    try:
        staged = rows.mapInPandas(FileStager(root, staging), schema).checkpoint(eager=True)
        return staged.mapInPandas(FilePublisher(root, staging), schema).checkpoint(eager=True)
    finally:
        tables.remove_folder(spark, f"{root.rstrip('/')}/{staging}")
