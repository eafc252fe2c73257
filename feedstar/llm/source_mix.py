"""Mixing sources to target weights with hash-threshold histograms.

Each text has a fixed pseudo-random place. A source takes all texts below a place
whose word counts add up to its budget. The place is found without sorting: words are
summed by source and range of places, and only the range in which the budget runs out
is divided again. Thresholds are nested: a larger budget takes the same texts and more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstar.llm.storage import Workspace

LEVEL_BITS, LEVELS = 12, 4
PLACE_BITS = LEVEL_BITS * LEVELS
_GAPS = " \t\n\v\f\r"


def count_words(text: str) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    trimmed = F.trim(F.col(text), F.lit(_GAPS))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", 0).otherwise(
        F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("bigint")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Add ``weight``: the cycle's values over the distinct sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.array(*map(F.lit, cycle))[place % len(cycle)])


def share_budget(sources: DataFrame, most: float) -> DataFrame:
    """Add ``target``: all words shared by ``weight``, no source above ``most`` times its ``source_size``.

    What a limited source cannot take goes to the others by weight. Sources are limited in
    the order of limit per weight, so running sums give the level at which that stops.
    """
    limit = F.col("source_size") * most
    order = Window.orderBy((limit / F.col("weight")), "weight", "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    ranked = sources.withColumn("level", left / weights)
    free = F.when(F.col("level") <= limit / F.col("weight"), F.col("level"))
    return ranked.withColumn("target", F.least(limit, F.col("weight") * F.coalesce(F.max(free).over(everything), F.lit(0.0)))
                             ).drop("level")


def _thresholds(sizes: DataFrame, budgets: DataFrame, work: Workspace) -> DataFrame:
    """By source, the place below which its texts add up to ``budget`` words, to the nearest text."""
    at = budgets.select("source", "budget", F.lit(0).cast("bigint").alias("prefix"))
    for level in range(1, LEVELS + 1):
        within = sizes.withColumn("prefix", F.shiftright("place", PLACE_BITS - LEVEL_BITS * (level - 1)))
        ranges = (_same_source(within, at, "prefix")
                  .groupBy("source", "budget", F.shiftright("place", PLACE_BITS - LEVEL_BITS * level).alias("prefix"))
                  .agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("prefix"))
        at = work.save(ranges.withColumn("before", upto - F.col("words"))
                       .where((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("words")))
                       .select("source", (F.col("budget") - F.col("before")).alias("budget"), "prefix", "words"), "level")
    return at.select("source", (F.col("prefix") + F.when(2 * F.col("budget") >= F.col("words"), 1).otherwise(0)).alias("below"))


def _same_source(left: DataFrame, right: DataFrame, *also: str, how: str = "inner") -> DataFrame:
    """Join on the source, null matching null; the right side has a row for each source."""
    right = right.withColumnsRenamed({c: f"right_{c}" for c in ("source", *also)})
    on = F.col("source").eqNullSafe(F.col("right_source"))
    for c in also:
        on &= F.col(c) == F.col(f"right_{c}")
    return left.join(right, on, how).drop(*[f"right_{c}" for c in ("source", *also)])


def mix_sources(documents: DataFrame, text: str = "text", id: str = "doc_id", source: str = "source",
                weights: DataFrame | None = None, most: float = 3.0) -> DataFrame:
    """How often to take each text, so that every source gives its share of the words.

    ``weights`` has a positive ``weight`` for each ``source``; without it, sources in code
    point order weigh 5, 2, 1, repeating. All columns of ``documents`` return with ``size``
    (words), ``source_size``, ``target`` (the source's words in the mix), ``copies`` and
    ``taken`` (copies times size). No text is taken more than ``most`` times, a whole number.
    Reruns take the same texts. Null sources are one source. Null texts have size 0. Rows with
    the same id and text are taken alike. Input columns with these names are replaced.
    """
    work = Workspace(documents.sparkSession, "mix")
    documents = documents.drop("size", "source_size", "target", "copies", "taken")
    place = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), id, text), 64 - PLACE_BITS)
    sizes = work.save(documents.select(F.col(source).alias("source"), count_words(text).alias("size"), place.alias("place")),
                      "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = cycled_weights(totals) if weights is None else _same_source(totals, weights)
    targets = share_budget(totals, most).withColumn(
        "full", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0))
    targets = work.save(targets, "targets")
    budgets = targets.select("source", (F.col("target") - F.col("full") * F.col("source_size")).alias("budget"))
    shares = _same_source(targets, _thresholds(sizes, budgets, work), how="left").select(
        "source", "source_size", "target", "full", F.coalesce("below", F.lit(0)).alias("below"))
    chosen = documents.withColumns({"size": count_words(text), "__place": place})
    shares = shares.withColumnRenamed("source", "__source")
    copies = (F.col("full") + (F.col("__place") < F.col("below")).cast("int")).cast("int")
    return (chosen.join(shares, F.col(source).eqNullSafe(F.col("__source")))
            .select(*documents.columns, "size", "source_size", "target", copies.alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))
