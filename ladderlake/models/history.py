"""Histories: dated versions of players, and weekly tables that late weeks are added to."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderlake.functions import epoch_to_timestamp, surrogate_key
from ladderlake.models.silver import UNKNOWN_COUNTRY
from ladderlake.operators.dedup import latest_by_key
from ladderlake.operators.joins import lookup_with_default
from ladderlake.session import cut_lineage, stored
from ladderlake.sinks import empty_partition, merge_upsert, replace_table
from ladderlake.sources.ladder import LADDER_SOURCE, RESPONSE_KEY, LadderResponses

#: What makes a new version of a player when it changes.
TRACKED = ["current_rank", "current_rating", "wins", "losses", "last_match_date", "statgroup_id", "gaming_name",
           "country_code"]
PLAYER_HISTORY_COLUMNS = ["player_pk", "profile_id", "gaming_name", "country_code", "country_name", "statgroup_id",
                          "wins", "losses", "current_rank", "current_rating", "last_match_date", "valid_from",
                          "valid_to", "is_current"]

#: Hashes of keys that are sent to every task at most, 8 bytes each.
MOST_RESENT = 1_000_000


def player_observations(responses: LadderResponses) -> DataFrame:
    """(profile_id, fetched_at, seen): each player as seen in each fetch, ``seen`` holding what is tracked.

    Every accepted response counts, also those that a later fetch of the page has replaced. If
    one fetch shows a player more than once, the greatest values count.
    """
    stats = responses.accepted_stats.select(
        *RESPONSE_KEY, "statgroup_id", "wins", "losses", F.col("rank").alias("current_rank"),
        F.col("rating").alias("current_rating"), epoch_to_timestamp("lastmatchdate").alias("last_match_date"))
    members = responses.typed_members.where("profile_id IS NOT NULL").select(
        *RESPONSE_KEY, F.col("personal_statgroup_id").alias("statgroup_id"), "profile_id",
        F.col("alias").alias("gaming_name"), F.col("country").alias("country_code"))
    return (stats.join(members, [*RESPONSE_KEY, "statgroup_id"]).groupBy("profile_id", "fetched_at")
            .agg(F.max(F.struct(*TRACKED)).alias("seen")))


def player_history(responses: LadderResponses, country_codes: DataFrame) -> DataFrame:
    """One row per player and version, valid from its first fetch until that of the next version.

    A version lasts while nothing tracked changes, so a player's versions neither overlap nor
    leave a gap, and values that come back start a new version.
    """
    by_time = Window.partitionBy("profile_id").orderBy("fetched_at")  # one row per fetch
    changes = (player_observations(responses).withColumn("before", F.lag("seen").over(by_time))
               .where(~F.col("seen").eqNullSafe(F.col("before"))))
    versions = changes.withColumn("valid_to", F.lead("fetched_at").over(by_time)).select(
        surrogate_key("profile_id", F.lit(LADDER_SOURCE)).alias("player_pk"), "profile_id", "seen.*",
        F.col("fetched_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
    lookup = country_codes.select("country_code", F.col("country").alias("country_name"))
    return (lookup_with_default(versions, lookup, "country_code", "country_name", UNKNOWN_COUNTRY)
            .select(*PLAYER_HISTORY_COLUMNS))


def landing_order(rows: DataFrame, dumps: DataFrame) -> DataFrame:
    """(file_date, landed_at, skipped): the weeks of ``rows``, by when their last dump row landed.

    A load that goes on from the newest loaded week skips a week that lands after a later one.
    """
    landed = dumps.groupBy("file_date").agg(F.max("ldts").alias("landed_at"))
    before = Window.orderBy("landed_at", "file_date").rowsBetween(Window.unboundedPreceding, -1)  # one row per week
    return (rows.select("file_date").distinct().join(landed, "file_date")
            .withColumn("skipped", F.coalesce(F.max("file_date").over(before) > F.col("file_date"), F.lit(False))))


def add_weeks(spark: SparkSession, late: DataFrame, path: str, key: str, staging: str) -> None:
    """Add weeks to the history at ``path``, whose rows each stay those of the latest week that has their key.

    A late week replaces rows of earlier weeks, never those of later ones; adding it again changes nothing.
    """
    stored = spark.read.parquet(path).select(F.col(key).alias("_key"), F.col("file_date").alias("_stored"))
    newest = latest_by_key(late, [key], ["file_date"])
    kept = newest.join(stored, (F.col(key) == F.col("_key")) & (F.col("_stored") > F.col("file_date")), "left_anti")
    merge_upsert(spark, kept, path, key, staging, "file_date")


def split_resent(rows: DataFrame, key: str, most: int = MOST_RESENT) -> tuple[DataFrame, DataFrame]:
    """The rows whose key stands in no other row, and the rest, from which each key's newest row is still to be chosen.

    Few keys are sent again in a later week. Hashes find them, so the rows of all others need no shuffle. A
    key that only shares its hash with another one is among the rest, and so are all rows if more than
    ``most`` hashes repeat: then they are too many to send to every task.
    """
    mark = F.xxhash64(key).alias("_mark")
    repeated = stored(rows.groupBy(mark).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_mark"), "repeated")
    if repeated.count() > most:
        return rows.where(F.lit(False)), rows
    marked, repeated = rows.select("*", mark), F.broadcast(repeated)
    return (marked.join(repeated, "_mark", "left_anti").drop("_mark"),
            stored(marked.join(repeated, "_mark", "left_semi").drop("_mark"), "resent"))


def _per_week(spark: SparkSession, path: str, name: str) -> DataFrame:
    return cut_lineage(spark.read.parquet(path).groupBy("file_date").agg(F.count(F.lit(1)).alias(name)))


def backfill(spark: SparkSession, rows: DataFrame, dumps: DataFrame, key: str, path: str) -> DataFrame:
    """Load a history in the order in which its weeks landed, then add the weeks that were skipped.

    The history is stored at ``path``. Returns ``file_date, landed_at, skipped, rows_before, rows_after``:
    each week's rows in the history before and after the skipped weeks were added.
    """
    rows = cut_lineage(rows)
    weeks = cut_lineage(landing_order(rows, dumps))
    of = lambda skipped: rows.join(F.broadcast(weeks.where(F.col("skipped") == skipped)), "file_date", "left_semi")
    replace_table(latest_by_key(of(False), [key], ["file_date"]), path, "file_date")
    before = _per_week(spark, path, "rows_before")
    add_weeks(spark, of(True), path, key, os.path.join(os.path.dirname(path), "_staging"))
    after = _per_week(spark, path, "rows_after")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return weeks.join(before, "file_date", "left").join(after, "file_date", "left").select(
        "file_date", "landed_at", "skipped", count("rows_before"), count("rows_after"))


def withdraw_week(spark: SparkSession, rows: DataFrame, path: str, key: str, week: dt.date, staging: str) -> None:
    """Take a week out of the history at ``path``, as if it had never landed.

    Keys whose row came from that week go back to their row of the latest other week in ``rows``, or vanish.
    ``rows`` are the weekly rows that the history was built from; those of keys with a single row may be
    missing. Withdrawing a week again changes nothing.
    """
    mark = F.xxhash64(key).alias("_mark")
    held = spark.read.parquet(path).where(F.col("file_date") == F.lit(week)).select(mark)
    others = rows.where((F.col("file_date") != F.lit(week)) & F.col(key).isNotNull())
    # Few keys stand in several weeks. Hashes find them, so whole rows need no shuffle; a key that only
    # shares its hash with one of them gets the row that it has.
    again = stored(others.select(mark).join(held, "_mark", "left_semi").distinct(), "again")
    others = others.select("*", mark).join(again, "_mark", "left_semi").drop("_mark")
    merge_upsert(spark, latest_by_key(others, [key], ["file_date"]), path, key, staging, "file_date")
    empty_partition(spark, path, "file_date", week)  # what is left there has no other week
