"""Column expressions shared by every layer.

Each helper returns a ``Column`` built from Spark's built-in functions, so it runs
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "as_date", "col_or_name", "date_key", "decimal_to_long", "duration_exact_secs",
    "duration_prefix_secs", "epoch_to_timestamp", "file_date_of", "lit_date", "month_start",
    "nan_to_null", "round_half_up_long", "safe_ratio", "surrogate_key", "to_array",
    "to_decimal2", "week_start",
]

# Separator used inside surrogate keys, e.g. "1~10" for game 1 and player 10.
KEY_SEPARATOR = "~"

NANOS_PER_SECOND = 1_000_000_000


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_date_of(path: Column | str) -> Column:
    """The landing date encoded in a relative file path.

    Landed dumps sit at ``{env}/{dataset}/{sunday}/{sunday}_{dataset}.parquet``, so the
    week is the third element of the path split on ``/``. Paths that do not follow
    the layout give NULL instead of failing the job.
    """
    third = F.try_element_at(F.split(col_or_name(path), "/"), F.lit(3))
    return F.try_to_date(third)


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined by ``~``; any NULL part gives NULL.

    Integers are printed in plain decimal by casting to string, so game 1 and
    player 10 hash the text ``1~10``.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(KEY_SEPARATOR))
        pieces.append(col_or_name(p).cast("string"))
    return F.md5(F.concat(*pieces))


def nan_to_null(c: Column | str) -> Column:
    c = col_or_name(c)
    return F.when(~F.isnan(c), c)


def round_half_up_long(c: Column | str) -> Column:
    """Round half away from zero to a whole number; NaN and out-of-range give NULL."""
    return F.round(nan_to_null(c), 0).try_cast("long")


def to_decimal2(c: Column | str) -> Column:
    """Two-place decimal, rounded half away from zero; NaN gives NULL."""
    return F.round(nan_to_null(c), 2).try_cast("decimal(38,2)")


def decimal_to_long(c: Column | str) -> Column:
    """Round a decimal half away from zero to a whole number (1000.50 gives 1001)."""
    return F.round(col_or_name(c), 0).try_cast("long")


def duration_prefix_secs(c: Column | str) -> Column:
    """Seconds read as the first four characters of the decimal text of a duration.

    This is the established rule of the warehouse: it equals the true number of
    seconds only for nanosecond durations from 1,000 to 9,999 s (754 s reads as 7540).
    """
    return F.substring(col_or_name(c).cast("string"), 1, 4).try_cast("long")


def duration_exact_secs(c: Column | str) -> Column:
    """Whole seconds of a nanosecond duration, rounded down."""
    return F.floor(col_or_name(c) / F.lit(NANOS_PER_SECOND)).cast("long")


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds as a zone-less UTC timestamp, whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", col_or_name(c), epoch)


def date_key(c: Column | str) -> Column:
    """A date as the integer ``yyyyMMdd``."""
    return F.date_format(col_or_name(c), "yyyyMMdd").cast("long")


def week_start(c: Column | str) -> Column:
    """The Sunday on or before a date or timestamp."""
    d = F.to_date(col_or_name(c))
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(c: Column | str) -> Column:
    return F.trunc(F.to_date(col_or_name(c)), "month")


def to_array(c: Column | str) -> Column:
    """Wrap a value as a one-element array without parsing it; NULL stays NULL."""
    c = col_or_name(c)
    return F.when(c.isNotNull(), F.array(c))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_or_name(num).cast("double"), col_or_name(den).cast("double"))


def lit_date(value: dt.date | str | None) -> Column:
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value
