"""Weekly player ratings with their uncertainty (Glicko).

All games of a week are rated together from the values at its beginning. A player's deviation
grows with every week without a game, so an old rating counts for less. The state after each
week is stored before the next one starts; a week reads its own games and one row per player.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.functions import week_start
from ladderlake.session import cut_lineage, stored

START_RATING, START_DEVIATION = 1500.0, 350.0
#: What a week adds to the square of a deviation.
WEEKLY_GROWTH = 35.0 ** 2
Q = math.log(10.0) / 400.0


def decided_games(dim_match: DataFrame, player_matches: DataFrame) -> DataFrame:
    """(week_start, winner_id, loser_id) of games between two known players with one winner."""
    seen = player_matches.select("game_id", "profile_id", "team", "winner").distinct()
    side = F.struct("winner", "profile_id", "team")
    games = seen.groupBy("game_id").agg(F.count(F.lit(1)).alias("n"), F.min(side).alias("lost"), F.max(side).alias("won"))
    games = games.where("n = 2 AND NOT lost.winner AND won.winner AND lost.profile_id != won.profile_id "
                        "AND lost.team != won.team")
    dated = dim_match.where("game_date IS NOT NULL").select("game_id", week_start("game_date").alias("week_start"))
    return games.join(dated, "game_id").select(
        "week_start", F.col("won.profile_id").alias("winner_id"), F.col("lost.profile_id").alias("loser_id"))


def _opening(state: DataFrame, week, player: str, prefix: str) -> DataFrame:
    """Each player's values at the beginning of ``week``, with columns named for ``prefix``."""
    idle = F.datediff(F.lit(week), F.col("week_start")) / 7
    widened = F.sqrt(F.least(F.lit(START_DEVIATION ** 2), F.col("deviation") ** 2 + idle * WEEKLY_GROWTH))
    return state.select(F.col("profile_id").alias(player), F.col("rating").alias(f"{prefix}r"),
                        widened.alias(f"{prefix}d"))


def _weight(deviation: Column) -> Column:
    return 1 / F.sqrt(1 + 3 * (Q / math.pi) ** 2 * deviation ** 2)


def rate_week(games: DataFrame, state: DataFrame, week) -> DataFrame:
    """The rows of the players of one week's ``profile_id, opponent, score`` games."""
    start = lambda c, value: F.coalesce(c, F.lit(value))
    rows = (games.join(_opening(state, week, "profile_id", "own_"), "profile_id", "left")
            .join(_opening(state, week, "opponent", "their_"), "opponent", "left")
            .select("profile_id", "score", start("own_r", START_RATING).alias("r"), start("own_d", START_DEVIATION).alias("d"),
                    start("their_r", START_RATING).alias("their_r"),
                    _weight(start("their_d", START_DEVIATION)).alias("g")))
    chance = 1 / (1 + F.pow(F.lit(10.0), -F.col("g") * (F.col("r") - F.col("their_r")) / 400))
    sums = rows.withColumn("e", chance).groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum("score").cast("long").alias("wins"), F.max("r").alias("r"),
        F.max("d").alias("d"), F.sum(F.col("g") * (F.col("score") - F.col("e"))).alias("surprise"),
        F.sum(F.col("g") ** 2 * F.col("e") * (1 - F.col("e"))).alias("known"))
    precision = 1 / F.col("d") ** 2 + Q ** 2 * F.col("known")
    return sums.select("profile_id", F.lit(week).alias("week_start"), "games", "wins",
                       (F.col("r") + Q / precision * F.col("surprise")).alias("rating"),
                       (1 / F.sqrt(precision)).alias("deviation"))


def weekly_ratings(dim_match: DataFrame, player_matches: DataFrame) -> DataFrame:
    """``profile_id, week_start, games, wins, rating, deviation`` per player and week with a game."""
    games = decided_games(dim_match, player_matches)
    played = cut_lineage(games.select("week_start", F.explode(F.array(
        F.struct(F.col("winner_id").alias("profile_id"), F.col("loser_id").alias("opponent"), F.lit(1.0).alias("score")),
        F.struct(F.col("loser_id").alias("profile_id"), F.col("winner_id").alias("opponent"), F.lit(0.0).alias("score")),
    )).alias("side")).select("week_start", "side.*"))
    weeks = [r[0] for r in played.select("week_start").distinct().orderBy("week_start").collect()]
    state = played.sparkSession.createDataFrame(
        [], "profile_id long, week_start date, games long, wins long, rating double, deviation double")
    rated = state
    for week in weeks:
        new = rate_week(played.where(F.col("week_start") == F.lit(week)), state, week)
        idle = state.join(played.where(F.col("week_start") == F.lit(week)).select("profile_id"), "profile_id", "left_anti")
        state = stored(idle.unionByName(new), "ratings")
        rated = rated.unionByName(state.where(F.col("week_start") == F.lit(week)))
    return rated
