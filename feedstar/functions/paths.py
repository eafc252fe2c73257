"""Parsing and building landing keys.

Feed pages land at ``movie/{yyyyMMdd}/{prefix}_movie_{locale}_{yyyyMMdd}_{page}.json``
and lookup lists at ``references/{yyyyMMdd}/{prefix}_references_{name}_{yyyyMMdd}.json``.
Locale and ranking date exist only in the key, so staging reads them back
from it. The file prefix is a parameter; ``feed`` is the default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PREFIX = "feed"


def first_group(text: Column, pattern: str) -> Column:
    """Group 1 of the first match of ``pattern``, NULL when there is none."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def path_locale(key: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Locale of a feed key: lower-case ``ll_cc`` after ``{prefix}_movie_``, else NULL."""
    return first_group(key, f"{prefix}_movie_([a-z]{{2}}_[a-z]{{2}})")


def path_date(key: Column, folder: str = "movie") -> Column:
    """Ranking date from the ``{folder}/yyyyMMdd/`` part of a key, NULL if absent or unreal."""
    return F.try_to_date(first_group(key, f"{folder}/([0-9]{{8}})/"), "yyyyMMdd")


def path_page(key: Column) -> Column:
    """Page number from a key ending ``_{page}.json``, NULL when absent."""
    return first_group(key, r"_([0-9]+)\.json$").try_cast("bigint")


def normalize_locale(tag: Column) -> Column:
    """``pt-BR`` -> ``pt_br``: separator to underscore, ASCII letters lower-cased."""
    return F.translate(F.translate(tag, "-", "_"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def feed_key(locale: Column, ranking_date: Column, page: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Landing key of a feed page; NULL when any part is NULL."""
    day = F.date_format(ranking_date, "yyyyMMdd")
    return F.concat(F.lit("movie/"), day, F.lit(f"/{prefix}_movie_"), locale, F.lit("_"), day,
                    F.lit("_"), page.cast("string"), F.lit(".json"))


def reference_key(name: Column, ranking_date: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Landing key of a lookup list; NULL when name or date is NULL."""
    day = F.date_format(ranking_date, "yyyyMMdd")
    return F.concat(F.lit("references/"), day, F.lit(f"/{prefix}_references_"), name, F.lit("_"), day,
                    F.lit(".json"))


def file_name(key: Column) -> Column:
    """Part of a key after its last '/'."""
    return F.regexp_extract(key, r"([^/]*)$", 1)


def dated_key(key: Column) -> Column:
    """``folder/name`` -> ``folder/{yyyyMMdd}/name`` with the name's first eight-digit run.

    NULL when the key is not exactly one folder deep or the name has no such run.
    """
    one_deep = key.rlike(r"^[^/]+/[^/]+$")
    folder = F.substring_index(key, "/", 1)
    name = F.substring_index(key, "/", -1)
    day = first_group(name, r"([0-9]{8})")
    return F.when(one_deep & day.isNotNull(), F.concat_ws("/", folder, day, name))
