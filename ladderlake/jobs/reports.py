"""Report and data-check jobs over a folder of raw tables (first load of the star)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.models.layers import DEFAULT_AS_OF, DEFAULT_ENV, Layers
from ladderlake.quality import report as Q
from ladderlake.reports import activity as A
from ladderlake.reports import players as P
from ladderlake.reports import star as S


def _layers(spark, root, env=DEFAULT_ENV, as_of=DEFAULT_AS_OF, materialize=False) -> Layers:
    return Layers(spark, root, env, as_of, materialize=materialize)


# star reports
def top_players(spark: SparkSession, root: str, k: int = 10, where=None) -> DataFrame:
    """The best k ladder players; ``where`` slices the ladder (e.g. by country_name)."""
    return S.top_players(_layers(spark, root).dim_player, k, where)


def counter_picks(spark: SparkSession, root: str, k: int = 3, min_games: int = 1,
                  matches_where=None, players_where=None) -> DataFrame:
    """Best counters per opposing civ; the predicates slice matches and players first."""
    L = _layers(spark, root)
    return S.counter_picks(L.fact_player_matches, L.dim_match, L.dim_civ, k, min_games,
                           matches_where, L.dim_player, players_where)


def civ_performance(spark: SparkSession, root: str, grain: str = "week", matches_where=None,
                    players_where=None) -> DataFrame:
    """Civ games, wins and win rate per period; the predicates slice matches and players."""
    L = _layers(spark, root)
    return S.civ_performance(L.fact_player_matches, L.dim_civ, L.dim_date, grain, L.dim_match,
                             matches_where, L.dim_player, players_where)


def civ_matchup_matrix(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return S.civ_matchup_matrix(L.fact_player_matches, L.dim_civ)


def map_civ_win_rates(spark: SparkSession, root: str, min_games: int = 1) -> DataFrame:
    L = _layers(spark, root)
    return S.map_civ_win_rates(L.fact_player_matches, L.dim_match, L.dim_civ, min_games)


def patch_civ_win_rates(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return S.patch_civ_win_rates(L.fact_player_matches, L.dim_match, L.dim_civ)


def elo_bracket_civ_win_rates(spark: SparkSession, root: str, width: int = 200) -> DataFrame:
    L = _layers(spark, root)
    return S.elo_bracket_civ_win_rates(L.fact_player_matches, L.dim_match, L.dim_civ, width)


def civ_match_duration(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return S.civ_match_duration(L.fact_player_matches, L.dim_match, L.dim_civ)


def player_match_history(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return S.player_match_history(L.fact_player_matches, L.dim_match, L.dim_player)


def country_player_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.country_player_summary(_layers(spark, root).dim_player)


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return S.rating_distribution(_layers(spark, root).dim_player)


def ladder_rating_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    history = S.player_match_history(L.fact_player_matches, L.dim_match, L.dim_player)
    return S.ladder_rating_reconciliation(L.dim_player, history)


def ladder_activity_gap(spark: SparkSession, root: str, min_days: int = 7) -> DataFrame:
    """Ladder players whose last ladder match is far later than their last match in the dumps."""
    L = _layers(spark, root)
    history = S.player_match_history(L.fact_player_matches, L.dim_match, L.dim_player)
    return S.ladder_activity_gap(L.dim_player, history, min_days)


def player_win_streaks(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return P.player_win_streaks(L.fact_player_matches, L.dim_match)


def player_head_to_head(spark: SparkSession, root: str, min_games: int = 3) -> DataFrame:
    L = _layers(spark, root)
    return P.player_head_to_head(L.silver_player_matches, L.dim_match, min_games)


def upset_rate_by_rating_gap(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return P.upset_rate_by_rating_gap(L.dim_match, L.silver_player_matches)


def ladder_rank_movement(spark: SparkSession, root: str) -> DataFrame:
    return P.ladder_rank_movement(_layers(spark, root).ladder_pages)


# activity over bronze records
def weekly_activity(spark: SparkSession, root: str, env: str = DEFAULT_ENV) -> DataFrame:
    L = _layers(spark, root, env)
    return A.weekly_activity(L.bronze_matches, L.bronze_players)


def new_players_per_week(spark: SparkSession, root: str, env: str = DEFAULT_ENV) -> DataFrame:
    L = _layers(spark, root, env)
    return A.new_players_per_week(L.bronze_matches, L.bronze_players)


def player_retention_cohorts(spark: SparkSession, root: str,
                             env: str = DEFAULT_ENV) -> DataFrame:
    L = _layers(spark, root, env)
    return A.player_retention_cohorts(L.bronze_matches, L.bronze_players)


def weekly_rating_trend(spark: SparkSession, root: str, env: str = DEFAULT_ENV) -> DataFrame:
    L = _layers(spark, root, env)
    return A.weekly_rating_trend(L.bronze_matches, L.bronze_players)


def team_game_civ_performance(spark: SparkSession, root: str,
                              env: str = DEFAULT_ENV) -> DataFrame:
    L = _layers(spark, root, env)
    return A.team_game_civ_performance(L.bronze_matches, L.bronze_players)


def civ_pick_rates(spark: SparkSession, root: str, env: str = DEFAULT_ENV) -> DataFrame:
    L = _layers(spark, root, env)
    return A.civ_pick_rates(L.bronze_matches, L.bronze_players)


def player_sessions(spark: SparkSession, root: str, gap_minutes: int = 30,
                    env: str = DEFAULT_ENV) -> DataFrame:
    L = _layers(spark, root, env)
    return A.player_sessions(L.bronze_matches, L.bronze_players, gap_minutes)


# data checks after a first load
def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.unique_key_failures(_tables(_layers(spark, root)))


def check_not_null_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.not_null_key_results(_tables(_layers(spark, root)))


def duration_threshold_check(spark: SparkSession, root: str) -> DataFrame:
    return Q.duration_threshold_results(_tables(_layers(spark, root)))


def date_threshold_check(spark: SparkSession, root: str,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return Q.date_threshold_results(_tables(_layers(spark, root, as_of=as_of)), as_of)


def freshness_check(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return Q.freshness_results(_tables(_layers(spark, root, as_of=as_of)), as_of)


def unmapped_countries(spark: SparkSession, root: str) -> DataFrame:
    return Q.unmapped_countries(_layers(spark, root).silver_player_stats)


def quality_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """All thirty checks; the shared models are materialized once, as thirty checks read them."""
    return Q.quality_report(_tables(_layers(spark, root, as_of=as_of, materialize=True)), as_of)


def one_sided_matches(spark: SparkSession, root: str) -> DataFrame:
    """Ranked matches that reach the fact with only one team's player."""
    L = _layers(spark, root)
    per_match = L.fact_player_matches.groupBy("match_fk").agg(
        F.count_distinct("team").alias("_teams"), F.count(F.lit(1)).alias("fact_rows"),
        F.max("team").alias("team_present"))
    one = per_match.where(F.col("_teams") == 1)
    games = L.dim_match.select(F.col("match_pk").alias("match_fk"), "game_id")
    silver = L.silver_player_matches.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("silver_rows"))
    out = one.join(games, "match_fk", "inner").join(silver, "game_id", "left")
    return out.select("match_fk", "game_id", "team_present", "fact_rows",
                      F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"))


def dangling_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose foreign key is NULL or has no dimension row, per key."""
    L = _layers(spark, root)
    checks = [("match_fk", L.dim_match, "match_pk"), ("player_fk", L.dim_player, "player_pk"),
              ("civ_fk", L.dim_civ, "civ_pk"), ("date_fk", L.dim_date, "date_pk")]
    frames = []
    for fk, dim, pk in checks:
        keys = dim.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull())
        missing = L.fact_player_matches.select(fk).join(keys, fk, "left_anti")
        frames.append(missing.agg(F.count(F.lit(1)).alias("dangling_rows")).select(
            F.lit(fk).alias("fk_column"), "dangling_rows",
            F.when(F.col("dangling_rows") > 0, "fail").otherwise("pass").alias("status")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _tables(L: Layers) -> dict[str, DataFrame]:
    names = ["bronze_matches", "bronze_players", "bronze_leaderboards", "bronze_statgroups",
             "silver_matches", "silver_player_matches", "silver_player_stats", "dim_civ",
             "dim_date", "dim_match", "dim_player", "fact_player_matches"]
    return {n: L.table(n) for n in names}
