"""Gold star schema: one fact and four dimensions.

Dimensions carry hashed surrogate keys; the fact swaps natural keys for them with
four inner joins, so player rows of other leaderboards, players missing from the
ladder and dates outside the calendar drop out of the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.functions import date_key, lit_date, surrogate_key
from ladderlake.operators.dedup import latest_by_key

CALENDAR_FIRST = dt.date(2020, 1, 1)
CALENDAR_LAST = dt.date(2029, 12, 31)

DIM_CIV_COLUMNS = ["civ_pk", "civ_name", "civ_weaknesses", "civ_strengths", "load_date"]
DIM_DATE_COLUMNS = ["date_pk", "date", "year", "month", "day", "day_of_week", "is_weekend"]
DIM_MATCH_COLUMNS = ["match_pk", "game_id", "map", "avg_elo", "game_duration_secs",
                     "actual_duration_secs", "game_started_timestamp", "game_date",
                     "team_0_elo", "team_1_elo", "leaderboard", "mirror", "patch", "rsrc",
                     "load_date", "source", "file_date"]
DIM_PLAYER_COLUMNS = ["player_pk", "profile_id", "gaming_name", "country_code", "country_name",
                      "statgroup_id", "wins", "losses", "current_rank", "current_rating",
                      "last_match_date", "load_date", "source"]
FACT_COLUMNS = ["fact_pk", "match_fk", "player_fk", "civ_fk", "date_fk", "team", "winner",
                "match_rating_diff", "new_rating", "old_rating", "source", "file_date",
                "load_date"]


def dim_civ(bronze_players: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per distinct non-null civ of the bronze player records, every leaderboard."""
    civs = bronze_players.where(F.col("civ").isNotNull()).select("civ").distinct()
    return civs.select(surrogate_key("civ").alias("civ_pk"), F.col("civ").alias("civ_name"),
                       F.lit("").alias("civ_weaknesses"), F.lit("").alias("civ_strengths"),
                       lit_date(as_of).alias("load_date"))


def date_spine(spark: SparkSession, first: dt.date = CALENDAR_FIRST,
               last: dt.date = CALENDAR_LAST) -> DataFrame:
    """Every day from ``first`` to ``last`` with calendar parts (Monday = 0, Sunday = 6)."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    return days.select(
        "date",
        F.year("date").cast("long").alias("year"),
        F.month("date").cast("long").alias("month"),
        F.dayofmonth("date").cast("long").alias("day"),
        F.weekday("date").cast("long").alias("day_of_week"),
        F.weekday("date").isin(5, 6).alias("is_weekend"),
    )


def dim_date(spine: DataFrame) -> DataFrame:
    return spine.select(date_key("date").alias("date_pk"), *DIM_DATE_COLUMNS[1:])


def dim_match(silver_matches: DataFrame, as_of: dt.date) -> DataFrame:
    """Newest silver row per game and source; ties to the greater ``rsrc``, then other values."""
    newest = latest_by_key(silver_matches, ["game_id", "source"], ["ldts", "rsrc"])
    return newest.select(
        surrogate_key("game_id", "source").alias("match_pk"),
        *[lit_date(as_of).alias(c) if c == "load_date" else F.col(c)
          for c in DIM_MATCH_COLUMNS[1:]])


def dim_player(player_stats: DataFrame, as_of: dt.date) -> DataFrame:
    """Newest ladder standing per player and source, keyed by a hash of both."""
    newest = latest_by_key(player_stats, ["profile_id", "source"], ["ldts", "rsrc"])
    return newest.select(
        surrogate_key("profile_id", "source").alias("player_pk"),
        *[lit_date(as_of).alias(c) if c == "load_date" else F.col(c)
          for c in DIM_PLAYER_COLUMNS[1:]])


def fact_player_matches(player_matches: DataFrame, civs: DataFrame, matches: DataFrame,
                        players: DataFrame, dates: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per silver player match that finds all four dimension rows.

    ``dim_date`` has a fixed size (one row per calendar day), so it is broadcast.
    The other dimensions grow with the data and are left to adaptive execution.
    """
    m = matches.select(F.col("game_id").alias("_m_game"), F.col("match_pk").alias("match_fk"),
                       F.col("game_date").alias("_m_date"))
    c = civs.select(F.col("civ_name").alias("_c_name"), F.col("civ_pk").alias("civ_fk"))
    p = players.select(F.col("profile_id").alias("_p_id"), F.col("player_pk").alias("player_fk"))
    d = F.broadcast(dates.select(F.col("date").alias("_d_date"), F.col("date_pk").alias("date_fk")))
    joined = (player_matches
              .join(m, player_matches["game_id"] == m["_m_game"], "inner")
              .join(p, F.col("profile_id") == F.col("_p_id"), "inner")
              .join(c, F.col("civ") == F.col("_c_name"), "inner")
              .join(d, F.col("_m_date") == F.col("_d_date"), "inner"))
    return joined.select(F.col("id").alias("fact_pk"), "match_fk", "player_fk", "civ_fk",
                         "date_fk", "team", "winner", "match_rating_diff", "new_rating",
                         "old_rating", "source", "file_date", lit_date(as_of).alias("load_date"))
