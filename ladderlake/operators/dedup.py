"""Deduplication operators.

``latest_by_key`` keeps the newest row per key with an aggregation of
``max(struct(order..., rest...))`` instead of a ``row_number`` window. The aggregate
is computed partially on the map side, so a key that holds a third of all rows is
reduced to one row per task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PACKED = "__latest"


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row ``DISTINCT``: NULLs compare equal and NaN equals NaN."""
    return df.distinct()


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  tiebreak: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the greatest ``order`` values, ties to the greatest remaining values.

    ``order`` columns are compared first, in the given sequence, then ``tiebreak``
    columns (default: every other column in table order), all descending with NULL
    lowest, so the result is the same whatever the input order. NULL keys form one
    group, as in ``GROUP BY``.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    if tiebreak is not None:
        rest = list(tiebreak) + [c for c in rest if c not in tiebreak]
    # written as SQL text: one call into the JVM however many columns there are
    fields = ", ".join(f"`{c}`" for c in order + rest)
    out = df.groupBy(*keys).agg(F.expr(f"max(struct({fields}))").alias(_PACKED))
    return out.selectExpr(*[f"`{c}`" if c in keys else f"{_PACKED}.`{c}` AS `{c}`"
                            for c in df.columns])
