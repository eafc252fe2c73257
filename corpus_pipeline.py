"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes (spark, docs, folder), works on all that the stage before kept and
returns the columns of the documents table; the last one returns token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.llm.jobs import tokenizer_path
from feedstar.llm.packing import pack_texts
from feedstar.llm.repeated_passages import remove_repeated_passages
from feedstar.llm.similar_texts import group_similar_texts
from feedstar.llm.source_mix import mix_sources
from feedstar.llm.storage import Workspace, read_table
from feedstar.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts that the toxicity classifier rejects go."""
    model = train_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies one row stays, that with the smallest id; of repeated rows, one.

    Rows are told apart by all their columns, since ids may be null or stand on several texts.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(*docs.columns).alias("hash"))
    rows = docs.withColumn("row", row)
    copies = group_similar_texts(rows.select("row", "text"), id="row").where("component_id <> row").select("row").distinct()
    # Both steps use the same key, so whole texts are shuffled once.
    return rows.join(copies, "row", "left_anti").dropDuplicates(["row"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of 35 words or more that occur more than once are cut from every text."""
    left = remove_repeated_passages(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document stands as often as the source mix takes it, up to three times."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their ids and places in sequences of 2048 tokens."""
    return pack_texts(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is written before the next one starts."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    before = None
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, folder), name.replace(" ", "-"))
        if before:
            work.drop(before)
        before = name.replace(" ", "-")
    return docs
