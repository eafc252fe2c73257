"""Written intermediate tables: they cut lineage and survive the loss of executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedstar.session import scratch_dir, ship_package


SETTINGS = {
    # Spark keeps shuffle files as long as their DataFrame lives; a written table needs them no longer.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A batch of texts stands in memory several times, in Spark and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def sparing(spark: SparkSession) -> Iterator[None]:
    """Queries that run within remove their shuffle files at once and hand texts to Python in small batches."""
    before = {key: spark.conf.get(key) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


class Workspace:
    """Intermediate tables of one job, in new folders under the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.job, self._made = spark, job, {}
        ship_package(spark)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table once and read it back. Saving a name again leaves the earlier files in place."""
        path = scratch_dir(self.spark, f"{self.job}-{name}")
        with sparing(self.spark):
            df.write.parquet(path)
        self._made.setdefault(name, []).append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete the files saved here under these names, once no later step reads them."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            for path in self._made.pop(name, []):
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
