"""Activity reports over bronze records: every leaderboard, one row per game.

Matches are reduced to one row per game (the newest landing, ties to the greater
file path, then the greater remaining values) before player rows are joined to them,
so a game re-sent in a later file is counted once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.functions import NANOS_PER_SECOND, safe_ratio, week_start
from ladderlake.operators.dedup import latest_by_key
from ladderlake.operators.sequences import sessions

RANKED_1V1 = "random_map"


def latest_match_per_game(bronze_matches: DataFrame) -> DataFrame:
    return latest_by_key(bronze_matches, ["game_id"], ["ldts", "rsrc"])


def appearances(bronze_matches: DataFrame, bronze_players: DataFrame,
                match_cols: list[str]) -> DataFrame:
    """Player rows with a known profile joined to their game's single match row."""
    games = latest_match_per_game(bronze_matches).select("game_id", *match_cols)
    players = bronze_players.where(F.col("profile_id").isNotNull())
    return players.join(games, "game_id", "inner")


def weekly_activity(bronze_matches: DataFrame, bronze_players: DataFrame) -> DataFrame:
    """Matches, player appearances, distinct players and mean real length per week and leaderboard."""
    games = latest_match_per_game(bronze_matches).withColumn(
        "week_start", week_start("started_timestamp"))
    per_match = games.groupBy("week_start", "leaderboard").agg(
        F.count_distinct("game_id").alias("matches"),
        F.avg(F.col("irl_duration") / F.lit(float(NANOS_PER_SECOND))).alias("mean_real_secs"))
    players = bronze_players.where(F.col("profile_id").isNotNull()).select("game_id",
                                                                           "profile_id")
    per_player = (players.join(games.select("game_id", "week_start", "leaderboard"), "game_id")
                  .groupBy("week_start", "leaderboard")
                  .agg(F.count(F.lit(1)).alias("appearances"),
                       F.count_distinct("profile_id").alias("players")))
    keys = (per_match["week_start"].eqNullSafe(per_player["week_start"])
            & per_match["leaderboard"].eqNullSafe(per_player["leaderboard"]))
    joined = per_match.join(per_player, keys, "left")
    return joined.select(per_match["week_start"], per_match["leaderboard"], "matches",
                         F.coalesce(per_player["appearances"], F.lit(0)).alias("appearances"),
                         F.coalesce(per_player["players"], F.lit(0)).alias("players"),
                         "mean_real_secs")


def first_weeks(app: DataFrame) -> DataFrame:
    """``profile_id, first_week``: the Sunday of each player's earliest game."""
    return (app.groupBy("profile_id").agg(F.min("started_timestamp").alias("_first"))
            .select("profile_id", week_start("_first").alias("first_week")))


def player_weeks(bronze_matches: DataFrame, bronze_players: DataFrame) -> DataFrame:
    """Distinct ``profile_id, week_start`` with an appearance, plus each player's first week."""
    app = appearances(bronze_matches, bronze_players, ["started_timestamp"])
    weeks = app.select("profile_id", week_start("started_timestamp").alias("week_start")).distinct()
    return weeks.join(first_weeks(app), "profile_id", "inner")


def new_players_per_week(bronze_matches: DataFrame, bronze_players: DataFrame) -> DataFrame:
    weeks = player_weeks(bronze_matches, bronze_players)
    return weeks.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active_players"),
        F.count_if(F.col("week_start").eqNullSafe(F.col("first_week"))).alias("new_players"))


def player_retention_cohorts(bronze_matches: DataFrame, bronze_players: DataFrame) -> DataFrame:
    """Of the players first seen in a week, how many play again each following week."""
    weeks = player_weeks(bronze_matches, bronze_players).where(
        F.col("week_start").isNotNull() & F.col("first_week").isNotNull())
    last_week: dt.date | None = weeks.agg(F.max("week_start")).collect()[0][0]
    sizes = (weeks.select("profile_id", F.col("first_week").alias("cohort_week")).distinct()
             .groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size")))
    if last_week is None:
        return sizes.select("cohort_week", F.lit(0).cast("long").alias("week_offset"),
                            "cohort_size", F.lit(0).cast("long").alias("active"),
                            F.lit(0.0).alias("retention")).where(F.lit(False))
    offsets = sizes.withColumn("week_offset", F.explode(F.sequence(
        F.lit(0), (F.datediff(F.lit(last_week), F.col("cohort_week")) / 7).cast("int"))))
    active = (weeks.withColumn("week_offset",
                               (F.datediff("week_start", "first_week") / 7).cast("int"))
              .groupBy(F.col("first_week").alias("cohort_week"), "week_offset")
              .agg(F.count(F.lit(1)).alias("active")))
    out = offsets.join(active, ["cohort_week", "week_offset"], "left")
    return out.select("cohort_week", F.col("week_offset").cast("long").alias("week_offset"),
                      "cohort_size", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                      safe_ratio(F.coalesce("active", F.lit(0)), "cohort_size")
                      .alias("retention"))


def weekly_rating_trend(bronze_matches: DataFrame, bronze_players: DataFrame) -> DataFrame:
    app = appearances(bronze_matches, bronze_players, ["started_timestamp", "leaderboard"])
    app = app.where(F.col("old_rating").isNotNull() & F.col("new_rating").isNotNull())
    change = F.col("new_rating") - F.col("old_rating")
    return (app.withColumn("week_start", week_start("started_timestamp"))
            .groupBy("week_start", "leaderboard")
            .agg(F.count(F.lit(1)).alias("appearances"),
                 F.avg("old_rating").alias("mean_old_rating"),
                 F.avg(change).alias("mean_change"),
                 F.avg(F.when(change > 0, 1.0).otherwise(0.0)).alias("gain_share")))


def team_game_rows(bronze_matches: DataFrame, bronze_players: DataFrame) -> DataFrame:
    """The decided player rows of every leaderboard except ranked 1v1."""
    games = latest_match_per_game(bronze_matches).where(
        F.col("leaderboard").isNotNull() & (F.col("leaderboard") != F.lit(RANKED_1V1)))
    players = bronze_players.where(F.col("profile_id").isNotNull()
                                   & F.col("winner").isNotNull())
    return players.join(games.select("game_id", "leaderboard"), "game_id", "inner")


def team_game_civ_performance(bronze_matches: DataFrame, bronze_players: DataFrame) -> DataFrame:
    """Civ games, wins and win rate on every leaderboard except ranked 1v1."""
    rows = team_game_rows(bronze_matches, bronze_players)
    return (rows.groupBy("leaderboard", "civ")
            .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("winner")).alias("wins"))
            .withColumn("win_rate", safe_ratio("wins", "games")))


def team_civ_pairs(bronze_matches: DataFrame, bronze_players: DataFrame) -> DataFrame:
    """Games and wins of every two civs on one team, against what both achieve on their own.

    Rows are counted per team and civ first. Two civs' pairs are the product of their counts, less
    those that pair a player with their own repeated rows.
    """
    rows = team_game_rows(bronze_matches, bronze_players).where("civ IS NOT NULL AND team IS NOT NULL")
    team = ["leaderboard", "game_id", "team"]

    def paired(*apart: str) -> DataFrame:
        """Ordered pairs of rows per two civs that share a team, and ``apart`` too where it is given."""
        sides = rows.groupBy(*team, *apart, "civ").agg(F.count(F.lit(1)).alias("n"), F.count_if("winner").alias("w"))
        other = sides.select(*team, *apart, F.col("civ").alias("civ_b"), F.col("n").alias("n_b"), F.col("w").alias("w_b"))
        return (sides.join(other, [*team, *apart]).where("civ <= civ_b")
                .groupBy("leaderboard", F.col("civ").alias("civ_a"), "civ_b")
                .agg(F.sum(F.col("n") * F.col("n_b")).alias("games"), F.sum(F.col("w") * F.col("w_b")).alias("wins")))

    own = paired("profile_id").select("leaderboard", "civ_a", "civ_b", F.col("games").alias("own_games"),
                                      F.col("wins").alias("own_wins"))
    once = F.when(F.col("civ_a") == F.col("civ_b"), 2).otherwise(1)  # equal civs meet in both orders
    left = lambda c: ((F.col(c) - F.coalesce(f"own_{c}", F.lit(0))) / once).cast("long").alias(c)
    pairs = (paired().join(own, ["leaderboard", "civ_a", "civ_b"], "left")
             .select("leaderboard", "civ_a", "civ_b", left("games"), left("wins")).where("games > 0"))
    alone = team_game_civ_performance(bronze_matches, bronze_players)
    of = lambda c: alone.select("leaderboard", F.col("civ").alias(c), F.col("win_rate").alias(f"{c}_rate"))
    rate = safe_ratio("wins", "games")
    return (pairs.join(of("civ_a"), ["leaderboard", "civ_a"]).join(of("civ_b"), ["leaderboard", "civ_b"])
            .select("leaderboard", "civ_a", "civ_b", "games", "wins", rate.alias("win_rate"),
                    (rate - (F.col("civ_a_rate") + F.col("civ_b_rate")) / 2).alias("synergy")))


def civ_pick_rates(bronze_matches: DataFrame, bronze_players: DataFrame) -> DataFrame:
    """Civ picks per leaderboard and Sunday-start week, with each civ's share of the week."""
    games = latest_match_per_game(bronze_matches).select(
        "game_id", "leaderboard", week_start("started_timestamp").alias("week_start"))
    rows = bronze_players.select("game_id", "civ").join(games, "game_id", "inner")
    picks = rows.groupBy("leaderboard", "week_start", "civ").agg(
        F.count(F.lit(1)).alias("picks"))
    # One row per civ of a leaderboard-week: the window holds aggregates, not picks.
    week = Window.partitionBy("leaderboard", "week_start")
    return picks.withColumn("share", safe_ratio("picks", F.sum("picks").over(week)))


def player_sessions(bronze_matches: DataFrame, bronze_players: DataFrame,
                    gap_minutes: int = 30) -> DataFrame:
    """Play sessions per player: games separated by more than ``gap_minutes`` of idle time.

    A game ends ``floor(irl_duration / 1e9)`` seconds after it starts (at its start when
    the duration is NULL). Sessions come from ``operators.sequences.sessions``, which
    range-partitions each player's games instead of gathering them in one task.
    """
    app = appearances(bronze_matches, bronze_players, ["started_timestamp", "irl_duration"])
    app = app.where(F.col("started_timestamp").isNotNull())
    secs = F.floor(F.col("irl_duration") / F.lit(NANOS_PER_SECOND))
    end = F.when(F.col("irl_duration").isNull(), F.col("started_timestamp")).otherwise(
        F.timestamp_add("SECOND", secs, F.col("started_timestamp")))
    app = app.select("profile_id", "game_id", "winner",
                     F.col("started_timestamp").alias("start"), end.alias("end"))
    found = sessions(app, "profile_id", "start", "end", "game_id", "winner", gap_minutes)
    return found.select(F.col("key").cast("long").alias("profile_id"), "session_start",
                        "session_end", F.col("games").cast("long").alias("games"),
                        F.col("wins").cast("long").alias("wins"))
