"""Quality rules for texts: fixed limits, then robust multivariate outliers by language and source.

Each text is a vector of transformed statistics. Every group's centre and covariance come
from its most central part alone (minimum covariance determinant): starting from medians,
the closest three quarters are found and measured again, several times. Texts too far from
their group's centre by Mahalanobis distance are rejected. Everything runs as DataFrame
expressions; no group is ever gathered.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstar.llm.source_mix import count_words
from feedstar.llm.storage import Workspace

CENTRAL = 0.75
STEPS = 4
_GAPS = " \t\n\v\f\r"
#: Transformed statistics, and a spread that is ordinary for each even where a group shows none.
VECTOR: dict[str, tuple[Callable[[Column], Column], float]] = {
    "word_length": (lambda words: F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words), 0.08),
    "symbols": (lambda words: F.log1p(20 * F.col("n_symbols") / words), 0.25),
    "same_lines": (lambda words: F.log1p(100 * F.col("n_dup_lines") / words), 0.5),
    "repeats": (lambda words: F.sqrt(F.col("n_repeat_words") / words), 0.15),
    "length": (lambda words: F.log(words), 1.0),
}


def _words() -> Column:
    return F.greatest(F.col("n_words"), F.lit(1)).cast("double")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once for an expression that uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in windows of ``window`` words that occur twice or more in the array."""
    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.when(i == 0, window).otherwise(F.least(F.lit(window), p - F.get(places, i - 1))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def same_places(found: Column) -> Column:
        beside = lambda x, i: F.coalesce(F.get(found, i)["hash"] == x["hash"], F.lit(False))
        twice = F.filter(found, lambda x, i: beside(x, i - 1) | beside(x, i + 1))
        return _let(F.array_sort(F.transform(twice, lambda x: x["at"])), covered)

    def of_hashes(hashes: Column) -> Column:
        sorted_hashes = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(sorted_hashes, same_places))

    def of_words(w: Column) -> Column:
        hashes = F.transform(F.slice(w, 1, F.size(w) - (window - 1)),
                             lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, window)]))
        return F.when(F.size(w) < window, 0).otherwise(_let(hashes, of_hashes))

    return _let(words, of_words).cast("bigint")


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and ``base_failed``."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: F.trim(line, F.lit(_GAPS)) != "")
    found = documents.withColumns({
        "n_words": count_words(text),
        "word_chars": F.length(F.translate(body, _GAPS, "")).cast("bigint"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).cast("bigint"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": repeated_words(F.split(F.trim(body, F.lit(_GAPS)), r"[\x20\x09-\x0D]+")),
    })
    return found.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def _chi_square_share(x: float, k: int) -> float:
    """Share of a chi-square distribution with k degrees of freedom below x."""
    term = total = 1 / (k / 2)
    for i in range(1, 400):
        term *= x / 2 / (k / 2 + i)
        total += term
    return total * math.exp(-x / 2 + k / 2 * math.log(x / 2) - math.lgamma(k / 2))


def chi_square_limit(share: float, k: int) -> float:
    low, high = 1e-9, 500.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square_share(middle, k) < share else (low, middle)
    return low


def _whitened(names: list[str]) -> Column:
    """Squared Mahalanobis distance from the group's centre, by the inverse Cholesky factor ``inverse``."""
    k = len(names)
    rows = [sum((F.col("inverse")[i * k + j] * (F.col(names[j]) - F.col("centre")[j]) for j in range(i + 1)), F.lit(0.0))
            for i in range(k)]
    return sum((r * r for r in rows), F.lit(0.0))


def _with_inverse(groups: DataFrame, k: int) -> DataFrame:
    """Add ``inverse``, the inverse of the Cholesky factor of the covariance columns c_i_j, row by row."""
    for i in range(k):
        for j in range(i + 1):
            rest = F.col(f"c_{j}_{i}") - sum((F.col(f"l_{i}_{m}") * F.col(f"l_{j}_{m}") for m in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}"))
    for j in range(k):
        for i in range(j, k):
            rest = sum((F.col(f"l_{i}_{m}") * F.col(f"w_{m}_{j}") for m in range(j, i)), F.lit(0.0))
            groups = groups.withColumn(f"w_{i}_{j}", (F.lit(1.0 if i == j else 0.0) - rest) / F.col(f"l_{i}_{i}"))
    return groups.withColumn("inverse", F.array(*[F.col(f"w_{i}_{j}") if j <= i else F.lit(0.0) for i in range(k) for j in range(k)]))


def robust_estimates(vectors: DataFrame, names: list[str], floors: list[float], work: Workspace) -> DataFrame:
    """Centre and scatter of each ``group`` by concentration steps; rows (group, centre, inverse)."""
    k = len(names)
    start = vectors.groupBy("group").agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in names])
    spread = [F.greatest((F.col(c)[2] - F.col(c)[0]) / 1.349, F.lit(f)) for c, f in zip(names, floors)]
    start = start.select("group", F.array(*[F.col(c)[1] for c in names]).alias("centre"), F.array(
        *[1 / spread[i] if i == j else F.lit(0.0) for i in range(k) for j in range(k)]).alias("inverse"))
    estimates = work.save(start, "estimates")
    widen = CENTRAL / _chi_square_share(chi_square_limit(CENTRAL, k), k + 2)  # the central part alone looks too narrow
    for _ in range(STEPS):
        far = vectors.join(estimates, "group").select("group", *names, _whitened(names).alias("distance"))
        limits = far.groupBy("group").agg(F.percentile_approx("distance", CENTRAL, 1000).alias("limit"))
        central = far.join(limits, "group").where("distance <= limit")
        moments = central.groupBy("group").agg(
            F.array(*[F.avg(c) for c in names]).alias("centre"),
            *[(widen * F.covar_pop(names[i], names[j]) + (floors[i] ** 2 if i == j else 0)).alias(f"c_{i}_{j}")
              for i in range(k) for j in range(i, k)])
        estimates = work.save(_with_inverse(moments, k).select("group", "centre", "inverse"), "estimates")
    return estimates


def judge_texts(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                share: float = 0.999999, least: int = 100) -> DataFrame:
    """The columns of ``documents`` but the text, its statistics, ``base_failed``, ``distance`` and ``kept``.

    A text fails the fixed limits with fewer than 50 words, or with more than half of its words in
    repeated 3-word windows; such texts and null ones are not kept. Others are kept unless their
    squared distance exceeds what a share of ``share`` of normal vectors stays below. Groups are
    language and source, null being a value of its own; those of fewer than ``least`` texts are judged
    together by language, and languages of fewer as one. Input columns with the new names are replaced.
    """
    work = Workspace(documents.sparkSession, "outliers")
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept"]
    documents = documents.drop(*new)
    names, floors = list(VECTOR), [x[1] for x in VECTOR.values()]
    found = text_statistics(documents.select(F.struct(*[c for c in documents.columns if c != text] or [F.lit(0).alias("none")])
                                             .alias("others"), F.col(lang).alias("lang"), F.col(source).alias("source"),
                                             F.col(text).alias("text"))).drop("text")
    found = work.save(found, "statistics")
    passed = found.where("not base_failed")
    sizes = passed.groupBy("lang", "source").agg(F.count("*").alias("texts"))
    by_lang = sizes.where(F.col("texts") < least).groupBy("lang").agg(F.sum("texts").alias("rest"))
    key = F.when(F.col("texts") >= least, F.struct(F.lit(2).alias("level"), "lang", "source")).when(
        F.col("rest") >= least, F.struct(F.lit(1).alias("level"), "lang", F.lit(None).cast("string").alias("source"))).otherwise(
        F.struct(F.lit(0).alias("level"), F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source")))
    by_lang = by_lang.withColumnRenamed("lang", "rest_lang")
    groups = sizes.join(by_lang, F.col("lang").eqNullSafe(F.col("rest_lang")), "left").select(
        F.col("lang").alias("g_lang"), F.col("source").alias("g_source"), F.xxhash64(F.to_json(key)).alias("group"))
    groups = work.save(groups, "groups")
    grouped = found.join(groups, F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source")), "left")
    vectors = grouped.where("not base_failed").select("group", *[make(_words()).alias(c) for c, (make, _) in VECTOR.items()])
    estimates = robust_estimates(work.save(vectors, "vectors"), names, floors, work)
    judged = grouped.withColumns({c: make(_words()) for c, (make, _) in VECTOR.items()}).join(estimates, "group", "left").withColumn(
        "distance", F.when(~F.col("base_failed"), _whitened(names)))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= chi_square_limit(share, len(names)), F.lit(True))
    others = [c for c in documents.columns if c != text]
    return judged.withColumn("kept", kept).select(*[F.col("others")[c].alias(c) for c in others], *new)
