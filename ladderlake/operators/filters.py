"""Row filters: the load window, high-water marks and simple predicates.

Window bounds are read from the one-row control table first and applied as literals.
A literal bound lets Spark prune ``file_date`` partitions of a landing before opening
any file; the same filter written as a scalar subquery would still open them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.functions import col_or_name


class ControlTableError(ValueError):
    """The control table does not describe one load window for the environment."""


def load_bounds(control: DataFrame, env: str) -> tuple[dt.date | None, dt.date | None]:
    """``(load_start_date, load_end_date)`` of ``env``; ``(None, None)`` when it has no row.

    The environment is matched exactly (case-sensitive). More than one row for the
    environment is an error rather than a silent choice.
    """
    rows = (control.where(F.col("environment") == F.lit(env))
            .select("load_start_date", "load_end_date").limit(2).collect())
    if len(rows) > 1:
        raise ControlTableError(f"environment {env!r} has more than one control row")
    if not rows:
        return None, None
    return rows[0]["load_start_date"], rows[0]["load_end_date"]


def window_predicate(date_col: Column | str, start: dt.date | None, end: dt.date | None,
                     include_start: bool = False) -> Column:
    """``start < date <= end`` (or ``start <= date`` when ``include_start``); a NULL bound keeps nothing."""
    if start is None or end is None:
        return F.lit(False)
    d = col_or_name(date_col)
    lower = d >= F.lit(start) if include_start else d > F.lit(start)
    return lower & (d <= F.lit(end))


def in_load_window(df: DataFrame, date_col: str, start: dt.date | None,
                   end: dt.date | None) -> DataFrame:
    """Rows whose ``date_col`` lies in the load window ``(start, end]``."""
    return df.where(window_predicate(date_col, start, end))


def high_watermark(target: DataFrame, date_col: str = "file_date"):
    """The greatest ``date_col`` of a table, or None when the table is empty."""
    return target.agg(F.max(date_col).alias("m")).collect()[0]["m"]


def above_watermark(df: DataFrame, mark, date_col: str = "file_date",
                    null_key: str | None = None) -> DataFrame:
    """Rows newer than the mark; with ``null_key``, rows whose key is NULL are kept too.

    A None mark (an empty or new target) keeps everything, so an empty table is
    treated as a first load.
    """
    if mark is None:
        return df
    keep = F.col(date_col) > F.lit(mark)
    if null_key is not None:
        keep = keep | F.col(null_key).isNull()
    return df.where(keep)
