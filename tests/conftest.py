"""Shared fixtures: one local Spark session and helpers that build small raw tables."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from feedstar.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", app_name="feedstar-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir() -> str:
    return tempfile.mkdtemp(prefix="feedstar-test-")


def page_json(entries: list, page: int | None = 1, **extra) -> str:
    doc = {"page": page, "results": entries, "total_pages": 10, "total_results": 200}
    if page is None:
        doc.pop("page")
    doc.update(extra)
    return json.dumps(doc)


def entry(mid, title="T", genres=(1,), pop=10.0, vote=5.0, votes=100, lang="en", date="2024-01-01",
          overview="o", **extra) -> dict:
    e = {"id": mid, "title": title, "original_title": title, "overview": overview, "release_date": date,
         "original_language": lang, "genre_ids": list(genres) if genres is not None else None,
         "popularity": pop, "vote_average": vote, "vote_count": votes}
    e.update(extra)
    return e


def feed_key(locale: str, day: str, page: int = 1) -> str:
    return f"movie/{day}/feed_movie_{locale}_{day}_{page}.json"


def raw_feed(spark, rows):
    """rows: (raw_movies, source_file, ingestion_ts text)."""
    df = spark.createDataFrame(rows, "raw_movies string, source_file string, ts string")
    return df.selectExpr("raw_movies", "source_file", "cast(ts as timestamp_ntz) as ingestion_ts")


def raw_lookup(spark, rows, text_col):
    df = spark.createDataFrame(rows, f"{text_col} string, source_file string, ts string")
    return df.selectExpr(text_col, "source_file", "cast(ts as timestamp_ntz) as ingestion_ts")
