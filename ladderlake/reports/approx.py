"""Approximate reports with bounded error, for fast slicing of long histories.

* Distinct players use HyperLogLog++ (``approx_count_distinct``) with a 1% relative
  standard deviation, well inside a 5% bound.
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``) with
  accuracy 10,000, i.e. a rank error of at most 0.01% of the group size.
* The most active players come from Spark's frequent-items sketch (``approx_top_k``), which
  tracks a fixed number of players per task and merges; with ``TRACKED_PLAYERS`` of them,
  counts are off by less than 0.05% of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.functions import NANOS_PER_SECOND, week_start
from ladderlake.reports.activity import latest_match_per_game

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
TRACKED_PLAYERS = 10_000
DURATION_QUANTILES =[0.5, 0.9, 0.99]
DECILES = [d / 10 for d in range(1, 10)]


def approx_distinct_players_weekly(bronze_matches: DataFrame,
                                   bronze_players: DataFrame) -> DataFrame:
    games = latest_match_per_game(bronze_matches).select(
        "game_id", "leaderboard", week_start("started_timestamp").alias("week_start"))
    players = bronze_players.where(F.col("profile_id").isNotNull()).select("game_id",
                                                                           "profile_id")
    rows = games.join(players, "game_id", "left")
    return rows.groupBy("week_start", "leaderboard").agg(
        F.approx_count_distinct("profile_id", DISTINCT_RSD).cast("double")
        .alias("players_estimate"))


def approx_duration_quantiles(bronze_matches: DataFrame) -> DataFrame:
    games = latest_match_per_game(bronze_matches).select(
        "leaderboard", F.floor(F.col("irl_duration") / F.lit(NANOS_PER_SECOND)).alias("secs"))
    games = games.where(F.col("secs").isNotNull())
    q = F.percentile_approx("secs", DURATION_QUANTILES, QUANTILE_ACCURACY)
    out = games.groupBy("leaderboard").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("leaderboard", "n",
                      *[F.col("_q")[i].cast("double").alias(name)
                        for i, name in enumerate(["p50", "p90", "p99"])])


def approx_rating_quantiles(dim_player: DataFrame) -> DataFrame:
    rated = dim_player.where(F.col("current_rating").isNotNull())
    q = rated.agg(F.percentile_approx("current_rating", DECILES, QUANTILE_ACCURACY).alias("q"))
    return q.select(F.posexplode("q").alias("i", "v")).select(
        (F.col("i") + 1).cast("long").alias("decile"), F.col("v").cast("double")
        .alias("rating_estimate"))


def approx_top_active_players(bronze_players: DataFrame, k: int = 20) -> DataFrame:
    top = bronze_players.where(F.col("profile_id").isNotNull()).agg(
        F.expr(f"approx_top_k(profile_id, {int(k)}, {TRACKED_PLAYERS})").alias("top"))
    return (top.select(F.inline("top"))
            .select(F.col("item").alias("profile_id"), F.col("count").cast("double").alias("count_estimate"))
            .orderBy(F.desc("count_estimate"), "profile_id"))
