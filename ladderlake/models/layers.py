"""Lazy composition of every model from a folder of raw input tables.

``Layers`` builds each model as a DataFrame the first time it is asked for and reuses
that DataFrame afterwards, so a report that needs the star plans it once. Nothing is
computed until an action runs; Catalyst sees the whole lineage from the raw scans and
prunes columns and pushes filters through it.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ladderlake.models import bronze, gold, silver
from ladderlake.operators.filters import load_bounds
from ladderlake.session import cut_lineage
from ladderlake.sources.ladder import LadderResponses, LandedPages
from ladderlake.sources.tables import INPUT_SCHEMAS, files_of_window, read_dumps, read_landing, read_table

DEFAULT_ENV = "dev"
DEFAULT_AS_OF = dt.date(2024, 4, 22)


class Layers:
    """Bronze, silver and gold models of one environment, built from raw tables."""

    def __init__(self, spark: SparkSession, root: str, env: str = DEFAULT_ENV,
                 as_of: dt.date = DEFAULT_AS_OF,
                 window: tuple[dt.date | None, dt.date | None] | None = None,
                 materialize: bool = False):
        """``window`` overrides the environment's load window from the control table.

        With ``materialize`` the models that feed several others (bronze dumps, silver
        tables, data-sized dimensions) are checkpointed in ``spark.checkpoint.dir`` when
        first asked for, and later models are built from the stored result: for jobs
        that read many models, such as the data checks, each is computed once.
        """
        self.spark = spark
        self.root = root
        self.env = env
        self.as_of = as_of
        self._window = window
        self._materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        return cut_lineage(df) if self._materialize else df

    # inputs
    @cached_property
    def match_dumps(self) -> DataFrame:
        return read_dumps(self.spark, self.root, "match_dumps")

    @cached_property
    def player_dumps(self) -> DataFrame:
        return read_dumps(self.spark, self.root, "player_dumps")

    @cached_property
    def ladder_pages(self) -> DataFrame:
        return read_table(self.spark, self.root, "ladder_pages")

    @cached_property
    def country_codes(self) -> DataFrame:
        return read_table(self.spark, self.root, "country_codes")

    @cached_property
    def load_control(self) -> DataFrame:
        return read_table(self.spark, self.root, "load_control")

    @cached_property
    def dump_catalog(self) -> DataFrame:
        return read_table(self.spark, self.root, "dump_catalog")

    @cached_property
    def bounds(self) -> tuple[dt.date | None, dt.date | None]:
        if self._window is not None:
            return self._window
        return load_bounds(self.load_control, self.env)

    def _of_window(self, dumps: DataFrame) -> DataFrame:
        return files_of_window(dumps, *self.bounds)

    # raw views and bronze
    @cached_property
    def raw_matches(self) -> DataFrame:
        return bronze.raw_matches(self._of_window(self.match_dumps), *self.bounds)

    @cached_property
    def raw_players(self) -> DataFrame:
        return bronze.raw_players(self._of_window(self.player_dumps), *self.bounds)

    @cached_property
    def bronze_matches(self) -> DataFrame:
        return self._keep(bronze.bronze_matches(self.raw_matches))

    @cached_property
    def bronze_players(self) -> DataFrame:
        return self._keep(bronze.bronze_players(self.raw_players))

    @cached_property
    def ladder(self) -> LadderResponses:
        return LadderResponses(self.ladder_pages)

    @cached_property
    def bronze_leaderboards(self) -> DataFrame:
        return bronze.bronze_leaderboards(self.ladder)

    @cached_property
    def bronze_statgroups(self) -> DataFrame:
        return bronze.bronze_statgroups(self.ladder)

    # silver
    @cached_property
    def silver_matches(self) -> DataFrame:
        return self._keep(silver.silver_matches(self.bronze_matches))

    @cached_property
    def silver_player_matches(self) -> DataFrame:
        return self._keep(silver.silver_player_matches(self.bronze_players))

    @cached_property
    def silver_player_stats(self) -> DataFrame:
        return self._keep(silver.silver_player_stats(self.bronze_leaderboards, self.bronze_statgroups,
                                          self.country_codes))

    # gold
    @cached_property
    def dim_civ(self) -> DataFrame:
        return self._keep(gold.dim_civ(self.bronze_players, self.as_of))

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(gold.date_spine(self.spark))

    @cached_property
    def dim_match(self) -> DataFrame:
        return self._keep(gold.dim_match(self.silver_matches, self.as_of))

    @cached_property
    def dim_player(self) -> DataFrame:
        return self._keep(gold.dim_player(self.silver_player_stats, self.as_of))

    @cached_property
    def fact_player_matches(self) -> DataFrame:
        return gold.fact_player_matches(self.silver_player_matches, self.dim_civ,
                                        self.dim_match, self.dim_player, self.dim_date,
                                        self.as_of)

    def table(self, name: str) -> DataFrame:
        """A model by its table name, e.g. ``layers.table('dim_match')``."""
        return getattr(self, name)


class LandedLayers(Layers):
    """The same models, built from landed dumps and pages and a stored control table.

    ``landing`` holds the folders ``matches``, ``players`` and ``ladder``; only the country lookup is
    read from ``root``. The dumps' weeks are folders, so a load window opens no other files.
    """

    def __init__(self, spark: SparkSession, root: str, landing: str, control: DataFrame,
                 env: str = DEFAULT_ENV, as_of: dt.date = DEFAULT_AS_OF):
        super().__init__(spark, root, env, as_of)
        self.landing = landing
        self.control = control

    def _landed(self, dataset: str, table: str) -> DataFrame:
        return read_landing(self.spark, os.path.join(self.landing, dataset), f"{INPUT_SCHEMAS[table]}, file_date date")

    def _of_window(self, dumps: DataFrame) -> DataFrame:
        return dumps

    @cached_property
    def match_dumps(self) -> DataFrame:
        return self._landed("matches", "match_dumps")

    @cached_property
    def player_dumps(self) -> DataFrame:
        return self._landed("players", "player_dumps")

    @cached_property
    def ladder(self) -> LandedPages:
        return LandedPages(self.spark, os.path.join(self.landing, "ladder"))

    @cached_property
    def load_control(self) -> DataFrame:
        return self.control
