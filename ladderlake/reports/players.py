"""Player-level reports: streaks, rivalries, upsets and ladder movement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.functions import safe_ratio
from ladderlake.operators.pairs import opposing_pairs, side_counts
from ladderlake.operators.sequences import runs
from ladderlake.sources import ladder

UPSET_BUCKET = 50
ELO_SCALE = 400.0


def player_win_streaks(fact: DataFrame, dim_match: DataFrame) -> DataFrame:
    """Longest win and loss streaks and the current streak per player, in time order.

    Runs come from ``operators.sequences.runs``, which range-partitions each player's
    games instead of gathering them in one task; a NULL result breaks a run.
    """
    m = dim_match.select(F.col("match_pk").alias("match_fk"), "game_started_timestamp")
    rows = fact.select("player_fk", "match_fk", "winner").join(m, "match_fk", "inner")
    found = runs(rows, "player_fk", ["game_started_timestamp", "match_fk"], "winner")
    per_player = found.groupBy(F.col("key").alias("player_fk")).agg(
        F.sum("len").alias("games"),
        F.max(F.when(F.col("value"), F.col("len"))).alias("_lw"),
        F.max(F.when(~F.col("value"), F.col("len"))).alias("_ll"),
        F.max(F.when(F.col("last") & F.col("value"), F.col("len"))
              .when(F.col("last") & ~F.col("value"), -F.col("len"))).alias("_current"))
    return per_player.select(
        "player_fk", F.col("games").cast("long").alias("games"),
        F.coalesce("_lw", F.lit(0)).cast("long").alias("longest_win_streak"),
        F.coalesce("_ll", F.lit(0)).cast("long").alias("longest_loss_streak"),
        F.coalesce("_current", F.lit(0)).cast("long").alias("current_streak"))


def player_head_to_head(player_matches: DataFrame, dim_match: DataFrame,
                        min_games: int = 3) -> DataFrame:
    """Pairs of players who met at least ``min_games`` times on opposite teams."""
    games = dim_match.select("game_id", "game_started_timestamp")
    rows = player_matches.join(games.select("game_id"), "game_id", "left_semi")
    sides = side_counts(rows, "game_id", "team", "profile_id")
    pairs = opposing_pairs(sides, "game_id", "team", "profile_id",
                           entity_condition=lambda a, b: a < b)
    with_time = pairs.join(games, "game_id", "inner")
    return (with_time.groupBy(F.col("entity").alias("player_a"),
                              F.col("opponent").alias("player_b"))
            .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins_a"),
                 F.sum("opponent_wins").alias("wins_b"),
                 F.max("game_started_timestamp").alias("last_met"))
            .where(F.col("games") >= min_games))


def upset_rate_by_rating_gap(dim_match: DataFrame, player_matches: DataFrame) -> DataFrame:
    """How often the lower-rated side of a ranked 1v1 wins, by rating gap, against the Elo expectation."""
    matches = dim_match.where(F.col("team_0_elo").isNotNull() & F.col("team_1_elo").isNotNull()
                              & (F.col("team_0_elo") != F.col("team_1_elo")))
    teams = (player_matches.groupBy("game_id", "team")
             .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("winner")).alias("_w"),
                  F.count_if(~F.col("winner")).alias("_l")))
    per_game = teams.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("_teams"),
        F.count_if(F.col("_w") == F.col("_n")).alias("_won"),
        F.count_if(F.col("_l") == F.col("_n")).alias("_lost"),
        F.max(F.when(F.col("_w") == F.col("_n"), F.col("team"))).alias("winning_team"))
    decided = per_game.where((F.col("_teams") == 2) & (F.col("_won") == 1)
                             & (F.col("_lost") == 1) & F.col("winning_team").isin("0", "1"))
    rows = matches.join(decided.select("game_id", "winning_team"), "game_id", "inner")
    gap = F.abs(F.col("team_0_elo") - F.col("team_1_elo"))
    lower_won = (((F.col("winning_team") == "0") & (F.col("team_0_elo") < F.col("team_1_elo")))
                 | ((F.col("winning_team") == "1") & (F.col("team_1_elo") < F.col("team_0_elo"))))
    rows = rows.select((F.floor(gap / UPSET_BUCKET) * UPSET_BUCKET).cast("long").alias("gap_low"),
                       lower_won.alias("upset"),
                       (1.0 / (1.0 + F.pow(F.lit(10.0), gap / F.lit(ELO_SCALE)))).alias("_exp"))
    return (rows.groupBy("gap_low")
            .agg(F.count(F.lit(1)).alias("matches"), F.count_if("upset").alias("upsets"),
                 F.avg("_exp").alias("expected_rate"))
            .select("gap_low", "matches", "upsets", safe_ratio("upsets", "matches")
                    .alias("upset_rate"), "expected_rate"))


def ladder_rank_movement(pages: DataFrame) -> DataFrame:
    """First and latest standing of every statgroup seen in two or more fetches."""
    obs = ladder.accepted_stats(pages).select("statgroup_id", "fetched_at", "rank", "rating",
                                              "wins", "losses")
    vals = F.struct("rank", "rating", "wins", "losses")
    agg = obs.groupBy("statgroup_id").agg(
        F.count_distinct("fetched_at").alias("_fetches"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.min_by(vals, F.struct("fetched_at", "rank")).alias("_first"),
        F.max_by(vals, F.struct(F.col("fetched_at"), -F.col("rank"))).alias("_last"))
    return agg.where(F.col("_fetches") >= 2).select(
        "statgroup_id", "first_seen", "last_seen",
        F.col("_first.rank").alias("rank_first"), F.col("_last.rank").alias("rank_last"),
        F.col("_first.rating").alias("rating_first"), F.col("_last.rating").alias("rating_last"),
        (F.col("_last.wins") - F.col("_first.wins")).alias("wins_gained"),
        (F.col("_last.losses") - F.col("_first.losses")).alias("losses_gained"))
