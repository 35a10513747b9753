"""The warehouse's thirty declared checks and the report that runs them together.

Checks take a mapping from table name to DataFrame, so they run the same way on
lazily built models and on tables read back from a warehouse folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.quality.checks import (duplicate_values, freshness, null_rows, pass_fail,
                                       threshold_status, threshold_violations, value_counts)

# Primary keys declared unique and not null, as (table, column).
KEY_COLUMNS = [
    ("bronze_matches", "game_id"),
    ("bronze_leaderboards", "statgroup_id"),
    ("bronze_statgroups", "profile_id"),
    ("silver_player_matches", "id"),
    ("dim_civ", "civ_pk"),
    ("dim_date", "date_pk"),
    ("dim_match", "match_pk"),
    ("dim_player", "player_pk"),
    ("fact_player_matches", "fact_pk"),
]
# Tables whose newest landing time must be within FRESHNESS_DAYS of the run date.
FRESHNESS_TABLES = ["bronze_matches", "bronze_players", "bronze_leaderboards",
                    "bronze_statgroups", "silver_matches", "silver_player_stats"]
FRESHNESS_DAYS = 7
# Duration bounds in seconds (exclusive) and the violations tolerated per column.
DURATION_COLUMNS = [("silver_matches", "game_duration_secs"),
                    ("silver_matches", "actual_duration_secs")]
DURATION_LOWER, DURATION_UPPER, DURATION_ERROR_LIMIT = 0, 10000, 10
# Date bounds (exclusive): the first day of plausible data and the day after the run.
DATE_COLUMNS = [("silver_matches", "game_started_timestamp"),
                ("silver_matches", "game_date"),
                ("silver_player_stats", "last_match_date")]
DATE_LOWER = dt.date(2022, 1, 1)
DATE_ERROR_LIMIT = 1
UNKNOWN_COUNTRY = "Unknown"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unique_key_failures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every key value that occurs more than once: ``table_name, column_name, value, occurrences``."""
    return _union([value_counts(tables[t], c).where(duplicate_values()).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences")
        for t, c in KEY_COLUMNS])


def not_null_key_results(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per key column: ``table_name, column_name, null_rows, status``."""
    return _union([tables[t].agg(null_rows(c).alias("null_rows")).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "null_rows",
        pass_fail(F.col("null_rows")).alias("status")) for t, c in KEY_COLUMNS])


def _columns_of(columns: list[tuple[str, str]], tables: Mapping[str, DataFrame]) -> dict[str, list[str]]:
    """The declared columns of each table that is present, so that a table is read once for all of them."""
    return {t: [c for name, c in columns if name == t] for t in dict(columns) if t in tables}


def duration_threshold_results(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([threshold_violations(tables[t], columns, DURATION_LOWER, DURATION_UPPER).select(
        "column_name", F.lit(DURATION_LOWER).cast("long").alias("lower"),
        F.lit(DURATION_UPPER).cast("long").alias("upper"),
        F.lit(DURATION_ERROR_LIMIT).cast("long").alias("error_limit"), "violations",
        threshold_status(F.col("violations"), DURATION_ERROR_LIMIT).alias("status"))
        for t, columns in _columns_of(DURATION_COLUMNS, tables).items()])


def date_threshold_results(tables: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    upper = as_of + dt.timedelta(days=1)
    return _union([threshold_violations(tables[t], columns, DATE_LOWER, upper).select(
        F.lit(t).alias("table_name"), "column_name",
        F.lit(DATE_LOWER).alias("lower_bound"), F.lit(upper).alias("upper_bound"), "violations",
        threshold_status(F.col("violations"), DATE_ERROR_LIMIT).alias("status"))
        for t, columns in _columns_of(DATE_COLUMNS, tables).items()])


def freshness_results(tables: Mapping[str, DataFrame], as_of: dt.date,
                      names: list[str] | None = None) -> DataFrame:
    return _union([freshness(tables[t], "ldts", as_of, FRESHNESS_DAYS).select(
        F.lit(t).alias("table_name"), "max_ldts", "threshold", "status")
        for t in (names or FRESHNESS_TABLES)])


def unmapped_countries(player_stats: DataFrame) -> DataFrame:
    """Ladder players whose country code found no name: one failing row per player."""
    return (player_stats.where(F.col("country_name") == F.lit(UNKNOWN_COUNTRY))
            .select("profile_id", "statgroup_id", "gaming_name", "country_code"))


def quality_report(tables: Mapping[str, DataFrame], as_of: dt.date, recorded: DataFrame | None = None) -> DataFrame:
    """All thirty checks: ``table_name, column_name, check_name, failures, status``.

    A load runs each table's checks as soon as the table is written, and records them. Given as
    ``recorded``, its results for ``tables`` are reported, and the tables aren't read again.
    """
    missing = {t for t, _ in KEY_COLUMNS + DURATION_COLUMNS + DATE_COLUMNS} | set(FRESHNESS_TABLES)
    missing -= set(tables)
    if missing:
        raise KeyError(f"quality report needs tables {sorted(missing)}")
    if recorded is None:
        return checks_report(tables, as_of)
    return recorded.where(F.col("table_name").isin(*tables)).select(
        "table_name", "column_name", "check_name", "failures", "status")


def checks_report(tables: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame | None:
    """The declared checks whose tables are present (e.g. after one table is loaded).

    None when no declared check applies to the given tables.
    """
    rows = []
    for t, c in [(t, c) for t, c in KEY_COLUMNS if t in tables]:
        counts = value_counts(tables[t], c).agg(F.count_if(duplicate_values()).alias("unique"),
                                                null_rows("value", F.col("occurrences")).alias("not_null"))
        found = counts.select(F.inline(F.array(*[
            F.struct(F.lit(check).alias("check_name"), F.col(check).alias("failures")) for check in counts.columns])))
        rows.append(found.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "check_name",
                                 "failures", pass_fail(F.col("failures")).alias("status")))
    fresh_tables = [t for t in FRESHNESS_TABLES if t in tables]
    fresh = freshness_results(tables, as_of, fresh_tables) if fresh_tables else None
    if fresh is not None:
        rows.append(fresh.select("table_name", F.lit("ldts").alias("column_name"),
                                 F.lit("freshness").alias("check_name"),
                                 F.when(F.col("status") == "warn", 1).otherwise(0).cast("long")
                                 .alias("failures"), "status"))
    if "silver_matches" in tables:
        dur = duration_threshold_results(tables)
        rows.append(dur.select(F.lit("silver_matches").alias("table_name"), "column_name",
                               F.lit("within_threshold").alias("check_name"),
                               F.col("violations").alias("failures"), "status"))
    if any(t in tables for t, _ in DATE_COLUMNS):
        dates = date_threshold_results(tables, as_of)
        rows.append(dates.select("table_name", "column_name",
                                 F.lit("within_threshold").alias("check_name"),
                                 F.col("violations").alias("failures"), "status"))
    if "silver_player_stats" in tables:
        unmapped = unmapped_countries(tables["silver_player_stats"]).agg(
            F.count(F.lit(1)).alias("failures"))
        rows.append(unmapped.select(F.lit("silver_player_stats").alias("table_name"),
                                    F.lit("country_name").alias("column_name"),
                                    F.lit("country_mapped").alias("check_name"), "failures",
                                    pass_fail(F.col("failures")).alias("status")))
    return _union(rows) if rows else None
