"""Stored tables that are always whole: a reader sees the last finished write, whatever happened since.

Every write puts its rows into a new batch folder of the table and then adds a small
version file under ``_versions`` that names the table's schema and current folders. A
write that stops before its version file leaves the table as it was; its folder is
ignored. Nothing is overwritten, so a table's new content may be computed from its old
one. The schema is stored too, so a table without rows can be read and streamed.

Several tables can change together: their new versions name one :func:`change`, and count
only once that change is finished, which is the creation of one small file.

One job writes a table at a time. Two writers at once cannot mix their rows: the second
one to finish fails. Folders that no version needs any more can be listed with
:func:`unused_folders` and deleted when no reader still uses them.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_FEED = "feed_pages"
RAW_GENRES = "genre_lists"
RAW_LANGUAGES = "language_lists"
LANDING = "landing_objects"

RAW_TEXT_COLUMN = {RAW_FEED: "raw_movies", RAW_GENRES: "raw_genres", RAW_LANGUAGES: "raw_languages"}

BATCH, VERSIONS, CHANGES = "batch", "_versions", "_changes"
#: The name that Spark gives to a partition without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Another job finished a write to the same table first."""


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table stored as ``{folder}/{name}.parquet``, or as ``{folder}/{name}`` as the daily run keeps it.

    Also lets the session parse documents that repeat a key name, since callers may bring their own session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    stored = read_table(spark, os.path.join(folder, name))
    return stored if stored is not None else spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none when it is missing."""
    p, fs = _jvm_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI; without a scheme it lies on the cluster's default file system, as for Spark's readers."""
    p, fs = _jvm_path(spark, path)
    return re.sub(r"^file:/(?!/)", "file:///", fs.makeQualified(p).toString())


def make_folder(spark: SparkSession, path: str) -> None:
    p, fs = _jvm_path(spark, path)
    fs.mkdirs(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    p, fs = _jvm_path(spark, path)
    fs.delete(p, True)


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Folder and file name pattern that stream a raw table: a stored table, a folder of part files or one file."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    stored = os.path.join(folder, name)
    if current_version(spark, stored):
        return stored, None
    p, fs = _jvm_path(spark, stored + ".parquet")
    return (stored + ".parquet", None) if fs.getFileStatus(p).isDirectory() else (folder, f"{name}.parquet")


def dated_folders(spark: SparkSession, base: str, from_day: str) -> list[str]:
    """Folders ``{base}/{kind}/{yyyyMMdd}`` of ``from_day`` and later, from listings only."""
    return [os.path.join(base, kind, day) for kind in _names(spark, base) for day in _names(spark, os.path.join(base, kind))
            if re.fullmatch(r"\d{8}", day) and day >= from_day]


def _version_numbers(spark: SparkSession, path: str) -> list[int]:
    return [int(n[:-5]) for n in _names(spark, os.path.join(path, VERSIONS)) if re.fullmatch(r"\d+\.json", n)]


def _read_json(spark: SparkSession, path: str) -> dict | None:
    """What a small file says; None when it is missing."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _create_json(spark: SparkSession, path: str, content: dict) -> bool:
    """Create a small file whole; False when it exists already."""
    target, fs = _jvm_path(spark, path)
    draft, _ = _jvm_path(spark, os.path.join(os.path.dirname(path), f".{uuid.uuid4().hex}"))
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps(content).encode()))
    finally:
        out.close()
    return not fs.exists(target) and fs.rename(draft, target)


def _version_file(path: str, number: int) -> str:
    return os.path.join(path, VERSIONS, f"{number:010d}.json")


def current_version(spark: SparkSession, path: str, number: int | None = None) -> dict | None:
    """What the newest finished version file under ``path`` says, or that of ``number``; None before the first write."""
    for each in [number] if number else sorted(_version_numbers(spark, path), reverse=True):
        content = _read_json(spark, _version_file(path, each))
        part_of = content.get("change")
        if number or not part_of or (_read_json(spark, os.path.join(path, part_of)) or {}).get("finished"):
            return content | {"number": each}
    return None


def commit_version(spark: SparkSession, path: str, content: dict, after: dict | None) -> None:
    """Make ``content`` the current version, the next one after the version ``after`` that it builds on.

    Versions in between that belong to an unfinished change are passed over, and that change can't be finished any more.
    """
    number = after["number"] + 1 if after else 1
    while found := _read_json(spark, _version_file(path, number)):
        if not found.get("change") or _decide(spark, os.path.join(path, found["change"]), False):
            break
        number += 1
    if found or not _create_json(spark, _version_file(path, number), content):
        raise ConcurrentWriteError(f"another job has written version {number} of {path}")


def _decide(spark: SparkSession, path: str, finished: bool) -> bool:
    """Whether the change at ``path`` is finished; the first caller's word holds."""
    _create_json(spark, path, {"finished": finished})
    return _read_json(spark, path)["finished"]


@contextmanager
def change(spark: SparkSession, root: str) -> Iterator[str]:
    """Writes that are given this value as ``change`` take effect together when the block ends, or not at all.

    Until then readers see the versions before, also the block itself. The tables lie on the file system of ``root``.
    """
    path = os.path.join(root, CHANGES, f"{uuid.uuid4().hex}.json")
    yield path
    if not _decide(spark, path, True):
        raise ConcurrentWriteError(f"another job has written to a table that the change {path} covers")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a finished table is at ``path``."""
    return current_version(spark, path) is not None or bool({"_SUCCESS", "_spark_metadata"} & set(_names(spark, path)))


def read_table(spark: SparkSession, path: str, schema: str | None = None, number: int | None = None) -> DataFrame | None:
    """The table at ``path``; an empty frame of ``schema`` (or None) before its first finished write.

    ``number`` names an earlier version. Finished Parquet folders written by other Spark
    jobs and streams can be read too.
    """
    version = current_version(spark, path, number)
    if version:
        return read_folders(spark, path, version, version["folders"])
    if table_exists(spark, path):
        return spark.read.parquet(path)
    return None if schema is None else spark.createDataFrame([], schema)


def read_folders(spark: SparkSession, path: str, version: dict, folders: list[str]) -> DataFrame:
    """The rows of some of a version's folders."""
    stored = StructType.fromJson(version["schema"])
    if not folders:
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).option("basePath", path).parquet(*[os.path.join(path, f) for f in folders]).select(*stored.names)


def _write(df: DataFrame, path: str, partition_by: list[str] | None, version: dict | None, kept: list[str], **notes) -> None:
    folder = f"{BATCH}={uuid.uuid4().hex}"
    # Hive-style names carry no types, so the stored schema is the table's only one; any column may be NULL.
    schema = json.loads(re.sub(r'"nullable": ?false', '"nullable": true', df.schema.json()))
    df.write.partitionBy(*partition_by or []).parquet(os.path.join(path, folder))
    if notes.get("change"):  # relative, so that a folder of tables can be moved
        notes["change"] = os.path.relpath(notes["change"], path)
    commit_version(df.sparkSession, path, {"schema": schema, "folders": [*kept, folder]} | notes, version)


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None, **notes) -> None:
    """Replace the table at ``path`` with ``df``, which may be computed from it; ``notes`` are kept in the version file."""
    _write(df, path, partition_by, current_version(df.sparkSession, path), [], **notes)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None, **notes) -> None:
    """Add the rows of ``df`` to the table at ``path``; ``notes`` are kept in the version file."""
    version = current_version(df.sparkSession, path)
    if version:
        names = [f["name"] for f in version["schema"]["fields"]]
        df = df.select(*names)
    _write(df, path, partition_by, version, version["folders"] if version else [], **notes)


def partitions(spark: SparkSession, path: str, column: str) -> dict[str, list[str]]:
    """Current folders of the table by their value of the partition column, from listings only."""
    version, out, prefix = current_version(spark, path), {}, f"{column}="
    for folder in version["folders"] if version else []:
        found = [folder] if f"/{prefix}" in folder else [f"{folder}/{n}" for n in _names(spark, os.path.join(path, folder)) if n.startswith(prefix)]
        for each in found:
            out.setdefault(each.split(f"/{prefix}")[1], []).append(each)
    return out


def replace_partitions(df: DataFrame, path: str, column: str, replaced: Callable[[str], bool], **notes) -> None:
    """Put ``df`` in place of the partitions whose value of ``column``, as text, is ``replaced``; all others stay."""
    spark = df.sparkSession
    version = current_version(spark, path)
    kept = [f for value, folders in partitions(spark, path, column).items() if not replaced(value) for f in folders]
    _write(df, path, [column], version, kept, **notes)


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders with rows of earlier versions or stopped writes that the table's current version does not read."""
    version = current_version(spark, path)
    used = {f.split("/")[0] for f in version["folders"]} if version else set()
    return [os.path.join(path, n) for n in _names(spark, path) if n.startswith(f"{BATCH}=") and n not in used]
