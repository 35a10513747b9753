"""Declared data-quality checks on loaded tables.

Each check is one aggregation over its table (no collect), so a whole report of
checks is a single Spark job whose identical sub-plans share their shuffles.
A check *passes* when it finds no failing rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.functions import lit_date


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """One row per value of ``column``, NULL included: ``value, occurrences``.

    One pass gives all that checks of a key need.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select(F.col(column).cast("string").alias("value"), "occurrences")


def duplicate_values() -> Column:
    """Which of the ``value_counts`` are non-null values held by more than one row."""
    return F.col("value").isNotNull() & (F.col("occurrences") > 1)


def null_rows(column: str, rows: Column | None = None) -> Column:
    """The number of rows whose ``column`` is NULL, where each row stands for ``rows`` (one by default)."""
    return F.coalesce(F.sum(F.when(F.col(column).isNull(), F.lit(1) if rows is None else rows)), F.lit(0))


def threshold_violations(df: DataFrame, columns: list[str], lower, upper) -> DataFrame:
    """One row for each of ``columns``: its values on or outside ``(lower, upper)``. NULL is not a violation."""
    outside = lambda c: F.count_if((F.col(c) <= F.lit(lower)) | (F.col(c) >= F.lit(upper)))
    found = df.agg(*[outside(c).alias(c) for c in columns])
    return found.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in columns])))


def threshold_status(violations: Column, error_limit: int) -> Column:
    """``'fail'`` when more than ``error_limit`` violations, else ``'pass'``."""
    return F.when(violations > F.lit(error_limit), F.lit("fail")).otherwise(F.lit("pass"))


def freshness_threshold(as_of: dt.date, days: int) -> Column:
    """Midnight of ``as_of - days`` as a zone-less timestamp."""
    return F.date_sub(lit_date(as_of), days).cast("timestamp_ntz")


def freshness(df: DataFrame, column: str, as_of: dt.date, days: int = 7) -> DataFrame:
    """One row ``max_ldts, threshold, status``: ``'warn'`` when stale or empty, else ``'pass'``."""
    threshold = freshness_threshold(as_of, days)
    newest = df.agg(F.max(column).alias("max_ldts"))
    return newest.select(
        "max_ldts", threshold.alias("threshold"),
        F.when(F.col("max_ldts") >= threshold, F.lit("pass")).otherwise(F.lit("warn"))
        .alias("status"))


def pass_fail(failures: Column) -> Column:
    return F.when(failures > 0, F.lit("fail")).otherwise(F.lit("pass"))
