"""Declarative data-quality checks.

A check is a predicate on a column; it passes when it finds no violations.
Row checks (not NULL, inside a range, inside an accepted set) of one table
are folded into a single aggregate, so the table is scanned once however
many checks it has. Uniqueness is a grouped count of non-null values seen
more than once. Only the not-NULL check treats NULL as a violation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One check: ``kind`` is not_null, unique, between or accepted_values."""

    table: str
    column: str
    kind: str
    lo: float | None = None
    hi: float | None = None
    values: tuple[str, ...] = ()
    # Extra columns a uniqueness check groups with (e.g. the load time).
    with_columns: tuple[str, ...] = ()
    # Optional row filter applied before a uniqueness check (e.g. open versions).
    where: str | None = None
    name: str = field(default="")

    @property
    def check_name(self) -> str:
        return self.name or self.kind


def violation(check: Check) -> Column:
    """Row-level violation predicate of a not_null, between or accepted_values check."""
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "between":
        return c.isNotNull() & ~c.between(check.lo, check.hi)
    if check.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(*check.values)
    raise ValueError(f"not a row check: {check.kind}")


def failed_checks(checks: list[Check]) -> Column:
    """The row checks that a row breaks, as an array of ``column check_name``; empty for a clean row."""
    found = [F.when(violation(c), F.lit(f"{c.column} {c.check_name}")) for c in checks if c.kind != "unique"]
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")


def row_check_counts(df: DataFrame, checks: list[Check]) -> DataFrame:
    """(column_name, check_name, failures) for row checks of one table, in one scan."""
    aggs = [F.count_if(violation(c)).alias(f"c{i}") for i, c in enumerate(checks)]
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{c.column}', '{c.check_name}', c{i}" for i, c in enumerate(checks))
    return wide.selectExpr(f"stack({len(checks)}, {stacked}) as (column_name, check_name, failures)")


def duplicate_values(df: DataFrame, check: Check) -> DataFrame:
    """Non-null values (with ``with_columns``) that occur in more than one row."""
    d = df.where(check.where) if check.where else df
    cols = [check.column, *check.with_columns]
    return (d.where(F.col(check.column).isNotNull()).groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def unique_count(df: DataFrame, check: Check) -> DataFrame:
    """(column_name, check_name, failures) of a uniqueness check."""
    return duplicate_values(df, check).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.column).alias("column_name"), F.lit(check.check_name).alias("check_name"), "failures")


def evaluate(spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Report (table_name, column_name, check_name, failures, passed), one row per check."""
    parts = []
    for table in dict.fromkeys(c.table for c in checks):
        df = tables[table]
        row_checks = [c for c in checks if c.table == table and c.kind != "unique"]
        if row_checks:
            parts.append(row_check_counts(df, row_checks).withColumn("table_name", F.lit(table)))
        for c in checks:
            if c.table == table and c.kind == "unique":
                parts.append(unique_count(df, c).withColumn("table_name", F.lit(table)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "check_name", F.col("failures").cast("bigint").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: total rows and NULLs (an empty string or array is not NULL), in one scan."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"c{i}")
                                                  for i, c in enumerate(cols)])
    stacked = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
    return (wide.selectExpr("_n as n_rows", f"stack({len(cols)}, {stacked}) as (column_name, failures)")
            .select("column_name", "n_rows", F.col("failures").cast("bigint").alias("failures"),
                    (F.col("failures") == 0).alias("passed")))


def range_summary(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """One row: values checked, NULLs, values outside [lo, hi], and whether none were."""
    c = F.col(column)
    return df.agg(F.count(c).alias("n_checked"), F.count_if(c.isNull()).alias("n_null"),
                  F.count_if(c.isNotNull() & ~c.between(lo, hi)).alias("failures")).withColumn(
        "passed", F.col("failures") == 0)


def values_outside(df: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """Distinct non-null values outside ``accepted`` with their row counts."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*accepted)).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
