"""Rating-model and approximate-report jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderlake.models.layers import DEFAULT_ENV, Layers
from ladderlake.ratings import models as RM
from ladderlake.reports import approx as AP


def civ_strength_ratings(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return RM.civ_strength_ratings(L.fact_player_matches, L.dim_civ)


def player_skill_ratings(spark: SparkSession, root: str) -> DataFrame:
    return RM.player_skill_ratings(Layers(spark, root).fact_player_matches)


def win_probability_model(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return RM.win_probability_model(L.fact_player_matches, L.dim_match, L.dim_civ)


def match_outcome_holdout_score(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return RM.match_outcome_holdout_score(L.fact_player_matches, L.dim_match, L.dim_civ)


def approx_distinct_players_weekly(spark: SparkSession, root: str,
                                   env: str = DEFAULT_ENV) -> DataFrame:
    L = Layers(spark, root, env)
    return AP.approx_distinct_players_weekly(L.bronze_matches, L.bronze_players)


def approx_duration_quantiles(spark: SparkSession, root: str, env: str = DEFAULT_ENV) -> DataFrame:
    return AP.approx_duration_quantiles(Layers(spark, root, env).bronze_matches)


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_rating_quantiles(Layers(spark, root).dim_player)


def approx_top_active_players(spark: SparkSession, root: str, k: int = 20,
                              env: str = DEFAULT_ENV) -> DataFrame:
    return AP.approx_top_active_players(Layers(spark, root, env).bronze_players, k)
