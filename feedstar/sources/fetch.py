"""Fetching the remote feed and lookup documents in parallel.

Requests are rows of a DataFrame (locale x page for the paged feed, one row
per lookup list), spread over partitions; each task calls the transport for
its rows and lands every response as one JSON file at its landing key. The
partition count caps how many requests run at once. A failing response
(HTTP status 400 or above) fails the task, so the job fails rather than
landing an error document. Tokens stay in the transport, never in a
DataFrame. The landing date is fixed once per run, so a run that straddles
midnight still lands one consistent date.
"""

from __future__ import annotations

import json
import os
import urllib.parse
import urllib.request
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from feedstar.functions import paths as P
from feedstar.sources import landing, tables


class FetchError(RuntimeError):
    """The remote service answered with an error status."""


@dataclass(frozen=True)
class HttpTransport:
    """GET with a bearer token read from an environment variable on the worker."""

    token_env: str = "FEED_API_TOKEN"
    timeout_s: float = 30.0

    def get(self, url: str, params: dict[str, str]) -> tuple[int, str]:
        query = urllib.parse.urlencode(params)
        req = urllib.request.Request(f"{url}?{query}" if query else url,
                                     headers={"Authorization": f"Bearer {os.environ.get(self.token_env, '')}",
                                              "accept": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class FolderTransport:
    """Serves responses captured in a landing folder (for replays and offline runs).

    A feed request (``language``, ``page``) on ``day`` is answered with
    ``movie/{day}/{prefix}_movie_{locale}_{day}_{page}.json``; a lookup request
    for ``name`` with ``references/{day}/{prefix}_references_{name}_{day}.json``.
    A missing file answers 404.
    """

    root: str
    day: str
    prefix: str = P.DEFAULT_PREFIX

    def get(self, url: str, params: dict[str, str]) -> tuple[int, str]:
        if "page" in params:
            locale = params["language"].replace("-", "_").lower()
            key = f"movie/{self.day}/{self.prefix}_movie_{locale}_{self.day}_{params['page']}.json"
        else:
            key = f"references/{self.day}/{self.prefix}_references_{params['name']}_{self.day}.json"
        from pyarrow import fs as pafs

        filesystem, base = landing.open_address(self.root)
        path = f"{base}/{key}"
        if filesystem.get_file_info(path).type == pafs.FileType.NotFound:
            return 404, json.dumps({"status_message": "not found"})
        with filesystem.open_input_stream(path) as f:
            return 200, f.read().decode("utf-8")


@dataclass(frozen=True)
class _FetchTask:
    transport: object

    def answer(self, url: str, params: dict[str, str]) -> str:
        status, body = self.transport.get(url, params)
        if status >= 400:
            raise FetchError(f"{url} {json.dumps(params)} answered {status}")
        return body

    def __call__(self, batches):
        for batch in batches:
            bodies = [self.answer(url, json.loads(params)) for url, params in zip(batch["url"], batch["params"])]
            yield batch[["key"]].assign(text=bodies)


def feed_requests(spark: SparkSession, locales: list[str], pages: int, url: str, day: str,
                  prefix: str = P.DEFAULT_PREFIX) -> DataFrame:
    """One request row per (locale, page 1..pages) with its landing key; ``day`` is yyyyMMdd."""
    loc = spark.createDataFrame([(x,) for x in locales], "language string")
    return page_requests(loc.select("language", F.explode(F.sequence(F.lit(1), F.lit(pages))).alias("page")), url, day, prefix)


def page_requests(pages: DataFrame, url: str, day: str, prefix: str = P.DEFAULT_PREFIX) -> DataFrame:
    """One request row per (language, page) row, where locales differ in their number of pages."""
    locale = P.normalize_locale(F.col("language"))
    ranking_date = F.to_date(F.lit(day), "yyyyMMdd")
    return pages.select(F.lit(url).alias("url"),
                      F.to_json(F.create_map(F.lit("language"), F.col("language"), F.lit("page"),
                                             F.col("page").cast("string"))).alias("params"),
                      P.feed_key(locale, ranking_date, F.col("page"), prefix).alias("key"),
                      locale.alias("locale"), F.col("page"))


def lookup_requests(spark: SparkSession, lookups: dict[str, str], day: str,
                    prefix: str = P.DEFAULT_PREFIX) -> DataFrame:
    """One request row per lookup list name with its URL and landing key."""
    rows = spark.createDataFrame(list(lookups.items()), "name string, url string")
    ranking_date = F.to_date(F.lit(day), "yyyyMMdd")
    return rows.select("url", F.to_json(F.create_map(F.lit("name"), F.col("name"))).alias("params"),
                       P.reference_key(F.col("name"), ranking_date, prefix).alias("key"), "name")


def fetch(requests: DataFrame, transport, landing_root: str, parallelism: int = 8) -> DataFrame:
    """Run every request and land each response at its key; returns (key, size_bytes, content_sha)."""
    from feedstar.session import ship_package
    ship_package(requests.sparkSession)
    spark = requests.sparkSession
    if isinstance(transport, FolderTransport):
        transport = replace(transport, root=tables.qualified(spark, transport.root))
    answers = requests.select("url", "params", "key").repartition(parallelism).mapInPandas(_FetchTask(transport), "key string, text string")
    # Each request is made once: the answers are kept before anything uses them.
    answers = answers.checkpoint(eager=True)
    landing.write_files(answers, landing_root)
    return answers.select("key", F.octet_length("text").cast("bigint").alias("size_bytes"), F.sha2("text", 256).alias("content_sha"))


@dataclass(frozen=True)
class _Pages(InputPartition):
    requests: list[tuple[str, int]]


def feed_source(transport, name: str = "paged_feed") -> type[DataSource]:
    """A data source that reads feed pages through ``transport``, to be registered once per session.

    After ``spark.dataSource.register(feed_source(transport))``, ``spark.read.format("paged_feed")``
    takes the options ``url``, ``locales`` (separated by commas), ``pages`` (of each locale) and
    ``pagesPerTask`` (10 unless set), and returns one row per page: locale, page and body.
    An error answer fails the read. Nothing is landed, so each action asks the service again.
    """
    task = _FetchTask(transport)

    class Reader(DataSourceReader):
        def __init__(self, options: dict[str, str]):
            self.url, self.size = options["url"], int(options.get("pagesPerTask", 10))
            self.requests = [(x.strip(), page) for x in options["locales"].split(",") for page in range(1, int(options["pages"]) + 1)]

        def partitions(self) -> list[InputPartition]:
            return [_Pages(self.requests[i:i + self.size]) for i in range(0, len(self.requests), self.size)]

        def read(self, partition: _Pages):
            for locale, page in partition.requests:
                yield locale, page, task.answer(self.url, {"language": locale, "page": str(page)})

    class Feed(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return "locale string, page int, body string"

        def reader(self, schema) -> DataSourceReader:
            return Reader(self.options)

    return Feed
