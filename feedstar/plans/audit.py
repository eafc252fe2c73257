"""Audits of the raw feed table: reloads, lateness, completeness, schema drift, strict casts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.functions import json as J
from feedstar.functions import paths as P
from feedstar.operators import flatten
from feedstar.operators.reload import latest_documents
from feedstar.sources.landing import content_sha

PAGE_SIZE = 20


def reload_audit(raw: DataFrame, text: str = "raw_movies") -> DataFrame:
    """File keys loaded more than once: loads, distinct contents, first/last load, exact copies.

    Contents are compared by SHA-256, so only hashes are shuffled.
    """
    r = raw.where(F.col("source_file").isNotNull()).select(
        "source_file", "ingestion_ts", content_sha(F.col(text)).alias("sha"))
    per_copy = r.groupBy("source_file", "ingestion_ts", "sha").agg(F.count(F.lit(1)).alias("n"))
    return (per_copy.groupBy("source_file").agg(
        F.sum("n").alias("n_rows"), F.count_distinct("ingestion_ts").alias("n_loads"),
        F.count_distinct("sha").alias("n_contents"), F.min("ingestion_ts").alias("first_ts"),
        F.max("ingestion_ts").alias("last_ts"), F.sum(F.col("n") - 1).alias("exact_copies"))
        .where(F.col("n_rows") > 1)
        .select("source_file", F.col("n_rows").cast("bigint"), "n_loads", "n_contents", "first_ts", "last_ts",
                (F.col("n_contents") > 1).alias("changed"), F.col("exact_copies").cast("bigint")))


def late_loads(raw: DataFrame) -> DataFrame:
    """(file, load time) pairs loaded on a calendar day after the file's ranking date."""
    key = F.col("source_file")
    d = raw.select("source_file", "ingestion_ts").distinct().select(
        "source_file", "ingestion_ts", P.path_locale(key).alias("file_locale"),
        P.path_date(key).alias("file_ranking_date"))
    days = F.datediff(F.to_date("ingestion_ts"), F.col("file_ranking_date"))
    return (d.where(F.col("file_ranking_date").isNotNull() & (days >= 1))
            .select("source_file", "ingestion_ts", "file_locale", "file_ranking_date", days.cast("int").alias("days_late")))


def feed_completeness(raw: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per (ranking date, locale): files, entries, short or empty files and the greatest page."""
    key = F.col("source_file")
    r = (raw.withColumn("file_locale", P.path_locale(key)).withColumn("file_ranking_date", P.path_date(key))
         .where(F.col("file_locale").isNotNull() & F.col("file_ranking_date").isNotNull()))
    docs = latest_documents(r)
    doc = J.parse(F.col("raw_movies"))
    sized = docs.select("file_ranking_date", "file_locale", doc.alias("_doc")).select(
        "file_ranking_date", "file_locale",
        F.coalesce(F.size(J.get_array(F.col("_doc"), "$.results")), F.lit(0)).alias("n"),
        J.get_long(F.col("_doc"), "$.page").alias("page"))
    sized = sized.withColumn("n", F.when(F.col("n") < 0, 0).otherwise(F.col("n")))
    return sized.groupBy("file_ranking_date", "file_locale").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").cast("bigint").alias("n_entries"),
        F.count_if(F.col("n") < page_size).alias("short_files"), F.max("page").alias("max_page"))


def feed_schema_drift(raw: DataFrame) -> DataFrame:
    """Per (field, JSON type) of feed entries: entries holding it and entries lacking the field.

    Each object entry contributes one row per member plus one marker row, so
    a single aggregation yields both the per-type counts and the number of
    entries; the final window runs over that small result (one row per
    field and type).
    """
    e = flatten.feed_entries(raw)
    members = F.try_variant_get(F.col(flatten.ELEMENT), "$", "map<string,variant>")
    objects = e.where(J.is_object(F.col(flatten.ELEMENT))).select(members.alias("m"))
    keys = F.concat(F.array(F.lit(None).cast("string")), F.map_keys("m"))
    rows = objects.select("m", F.explode(keys).alias("field"))
    typed = rows.select("field", F.when(F.col("field").isNotNull(), J.kind(F.col("m")[F.col("field")]))
                        .alias("json_type"))
    counts = typed.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("n_entries"))
    total = F.max(F.when(F.col("field").isNull(), F.col("n_entries"))).over(Window.partitionBy())
    having = F.sum("n_entries").over(Window.partitionBy("field"))
    return (counts.withColumn("n_missing", (total - having).cast("bigint"))
            .where(F.col("field").isNotNull()))


# Fields a strict typed read checks: key -> kind of value it must hold.
STRICT_FIELDS = {
    "id": "integral",
    "vote_count": "integral",
    "popularity": "number",
    "vote_average": "number",
    "release_date": "date",
    "genre_ids": "integral_array",
}


def _valid(value, type_name, kind: str):
    if kind == "integral":
        return J.typed(value, type_name, "long").isNotNull()
    if kind == "number":
        return J.typed(value, type_name, "double").isNotNull()
    if kind == "date":
        return J.typed(value, type_name, "date").isNotNull()
    if kind == "integral_array":
        arr = F.try_variant_get(value, "$", "array<variant>")
        return type_name.startswith("ARRAY") & F.forall(
            arr, lambda x: F.is_variant_null(x) | J.integral(x).isNotNull())
    raise ValueError(kind)


def strict_cast_failures(raw: DataFrame) -> DataFrame:
    """(entry, field) values a strict typed read would reject, with the offending value."""
    e = flatten.feed_entries(raw)
    el = F.col(flatten.ELEMENT)
    pairs = F.array(*[F.struct(F.lit(name).alias("field"), F.variant_get(el, f"$.{name}", "variant").alias("v"))
                      for name in STRICT_FIELDS])
    exploded = e.select("source_file", "ingestion_ts", "pos", F.explode(pairs).alias("p")).select(
        "source_file", "ingestion_ts", "pos", "p.field", "p.v")
    present = exploded.where(F.col("v").isNotNull() & ~F.is_variant_null(F.col("v")))
    typed = present.withColumn("_t", F.schema_of_variant(F.col("v")))
    bad = None
    for name, kind in STRICT_FIELDS.items():
        cond = (F.col("field") == name) & ~_valid(F.col("v"), F.col("_t"), kind)
        bad = cond if bad is None else bad | cond
    return typed.where(bad).select("source_file", "ingestion_ts", "pos", "field",
                                   J.compact_text(F.col("v")).alias("raw_value"))


def normalize_locale(raw: DataFrame, prefix: str = P.DEFAULT_PREFIX) -> DataFrame:
    """Keys carrying a locale tag in any case or separator form, with its normalized form."""
    pattern = f"{prefix}_movie_([A-Za-z]{{2}}[-_][A-Za-z]{{2}})_"
    keys = raw.select("source_file").where(F.col("source_file").isNotNull()).distinct()
    tag = P.first_group(F.col("source_file"), pattern)
    return (keys.select("source_file", tag.alias("raw_tag")).where(F.col("raw_tag").isNotNull())
            .withColumn("normalized", P.normalize_locale(F.col("raw_tag")))
            .withColumn("is_canonical", F.col("raw_tag") == F.col("normalized")))


def landing_name(raw: DataFrame, prefix: str = P.DEFAULT_PREFIX) -> DataFrame:
    """Per distinct (key, content): the key rebuilt from locale, date and the document's page."""
    parsed = raw.where(F.col("source_file").isNotNull()).select(
        "source_file", content_sha(F.col("raw_movies")).alias("_sha"), J.parse(F.col("raw_movies")).alias("_doc"))
    r = parsed.select("source_file", "_sha", J.get_long(F.col("_doc"), "$.page").alias("page")).distinct()
    key = F.col("source_file")
    expected = P.feed_key(P.path_locale(key, prefix), P.path_date(key), F.col("page"), prefix)
    return r.select("source_file", "page", expected.alias("expected_key"),
                    F.coalesce(expected == key, F.lit(False)).alias("matches"))
