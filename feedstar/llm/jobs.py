"""The corpus operators applied to the standard tables of a folder.

Each job takes (spark, folder), reads the whole table and returns one row per
record, with digests in place of long texts. Classifiers learn from one part of
the labelled texts, told apart by a checksum of the id; ``held_out`` marks the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.llm.language_id import predict_language, train_language_model
from feedstar.llm.nearest_vectors import nearest_vectors
from feedstar.llm.packing import pack_texts
from feedstar.llm.page_text import extract_main_text
from feedstar.llm.quality_classifier import score_quality, train_quality
from feedstar.llm.repeated_lines import drop_common_lines
from feedstar.llm.repeated_passages import remove_repeated_passages
from feedstar.llm.similar_texts import group_similar_texts
from feedstar.llm.source_mix import mix_sources
from feedstar.llm.storage import read_table
from feedstar.llm.text_outliers import judge_texts
from feedstar.llm.toxicity import score_toxicity, train_toxicity
from feedstar.llm.vector_codes import encode_vectors

GAPS = r"[\x20\x09-\x0D]+"


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document falls into, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def joined_words(text: str) -> Column:
    """The words of a text, joined by single spaces; empty for null."""
    return F.coalesce(F.trim(F.regexp_replace(text, GAPS, " ")), F.lit(""))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score and whether it counts as toxic."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train_toxicity(documents.where(fold(3) != 1), read_table(spark, folder, "labels").where(fold(3) != 1))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest other embeddings of each one whose id is divisible by 50."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its distinct 5-word shingles and the smallest id among its near copies."""
    return group_similar_texts(read_table(spark, folder, "documents").select("doc_id", "text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces with their places in sequences of 2048 tokens."""
    return pack_texts(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path(), with_ids=False)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its statistics, and whether it passes the fixed and the statistical rules."""
    return judge_texts(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")).drop("lang", "source")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words the mix takes, so that each source meets its target."""
    return mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language as predicted from the text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train_language_model(documents.where(fold(5) != 0))
    return predict_language(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many lie in passages of 35 words or more that occur elsewhere, and a hash of the rest."""
    left = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed",
                       F.sha2(joined_words("text").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score and whether it counts as good."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train_quality(documents, read_table(spark, folder, "labels").where(fold(4) != 2))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: the text of its article."""
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: its 4-byte code, the error of the code and that of its label's codes."""
    return encode_vectors(read_table(spark, folder, "embeddings"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them stand in 10 documents or more, and a hash of the rest."""
    left = drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
