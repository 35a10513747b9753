"""Join helpers.

Broadcasting is used only behind a size check: ``broadcast_if_small`` counts at most
``max_rows + 1`` rows of the candidate side (a bounded job) and falls back to a
shuffle join when the side is larger. Sides whose size is only known at run time
and whose bound is not proven are left to adaptive query execution, which converts a
sort-merge join into a broadcast join after measuring the shuffled side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task without measuring it first.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_with_default(df: DataFrame, lookup: DataFrame, key: str, value: str,
                        default: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left-join ``lookup`` on ``key`` (exact match) and fill misses and NULL keys with ``default``.

    The lookup is reduced to one value per key first (the smallest), so a repeated
    code can never multiply rows.
    """
    one_per_key = (lookup.where(F.col(key).isNotNull())
                   .groupBy(key).agg(F.min(value).alias(value)))
    side = broadcast_if_small(one_per_key, max_rows)
    joined = df.join(side, on=key, how="left")
    return joined.withColumn(value, F.coalesce(F.col(value), F.lit(default)))
