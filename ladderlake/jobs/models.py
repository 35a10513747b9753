"""Jobs that build one model of the warehouse from a folder of raw tables.

Every job takes ``(spark, root)`` plus keyword parameters. The raw views are lazy. The others
load their table into ``warehouse``, run its checks and return the table as stored: an existing
table is replaced or upserted as in the full load. Without ``warehouse``, a fresh folder of the
session's shared work folder takes the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ladderlake.models.layers import DEFAULT_AS_OF, DEFAULT_ENV, Layers
from ladderlake.models.pipeline import Warehouse, load_table
from ladderlake.session import new_run_dir


def _loaded(layers: Layers, name: str, warehouse: str | None) -> DataFrame:
    wh = Warehouse(layers.spark, warehouse or new_run_dir(layers.spark, "warehouse"))
    model = layers.table(name)
    load_table(wh, name, model, layers.as_of)
    return wh.read(name).select(*model.columns)


def raw_matches_view(spark: SparkSession, root: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Distinct landed match records of the environment's load window, with lineage."""
    return Layers(spark, root, env).raw_matches


def raw_players_view(spark: SparkSession, root: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Distinct landed player records of the environment's load window, with lineage."""
    return Layers(spark, root, env).raw_players


def bronze_matches(spark: SparkSession, root: str, env: str = DEFAULT_ENV, warehouse: str | None = None) -> DataFrame:
    return _loaded(Layers(spark, root, env), "bronze_matches", warehouse)


def bronze_players(spark: SparkSession, root: str, env: str = DEFAULT_ENV, warehouse: str | None = None) -> DataFrame:
    return _loaded(Layers(spark, root, env), "bronze_players", warehouse)


def bronze_leaderboards(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _loaded(Layers(spark, root), "bronze_leaderboards", warehouse)


def bronze_statgroups(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _loaded(Layers(spark, root), "bronze_statgroups", warehouse)


def silver_matches(spark: SparkSession, root: str, env: str = DEFAULT_ENV, warehouse: str | None = None) -> DataFrame:
    return _loaded(Layers(spark, root, env), "silver_matches", warehouse)


def silver_player_matches(spark: SparkSession, root: str, env: str = DEFAULT_ENV, warehouse: str | None = None) -> DataFrame:
    return _loaded(Layers(spark, root, env), "silver_player_matches", warehouse)


def silver_player_stats(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _loaded(Layers(spark, root), "silver_player_stats", warehouse)


def dim_civ(spark: SparkSession, root: str, env: str = DEFAULT_ENV,
            as_of: dt.date = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    return _loaded(Layers(spark, root, env, as_of), "dim_civ", warehouse)


def dim_match(spark: SparkSession, root: str, env: str = DEFAULT_ENV,
              as_of: dt.date = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    return _loaded(Layers(spark, root, env, as_of), "dim_match", warehouse)


def dim_player(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    return _loaded(Layers(spark, root, as_of=as_of), "dim_player", warehouse)


def fact_player_matches(spark: SparkSession, root: str, env: str = DEFAULT_ENV,
                        as_of: dt.date = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    return _loaded(Layers(spark, root, env, as_of), "fact_player_matches", warehouse)
