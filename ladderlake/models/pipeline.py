"""The landing-to-gold load as one job: bronze, silver and gold written in order.

Each layer is written to the warehouse folder and read back before the next layer is
built from it, so every layer's lineage starts at stored files (an executor lost in
gold never recomputes bronze). History tables are upserted by key and partitioned by
``file_date``; their batches carry only file dates above the table's high-water mark.
Before anything is written, stored tables are compared with the models: a changed column
or type stops the load. Each table's declared data checks run right after it is written and
are stored next to the tables.

Running the load again on the same input changes nothing, except that rows whose key
is NULL are inserted again (a NULL key never matches an existing row).
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ladderlake.models import gold, silver
from ladderlake.models.layers import DEFAULT_AS_OF, DEFAULT_ENV, Layers
from ladderlake.operators.filters import above_watermark, high_watermark
from ladderlake.operators.joins import broadcast_if_small
from ladderlake.quality.report import checks_report
from ladderlake.sinks import check_schema, merge_upsert, read_stored, replace_table, table_exists


@dataclass(frozen=True)
class Load:
    """How a table takes a batch: replaced whole, or upserted where it has a ``key``.

    With ``newer_only`` a batch is cut to file dates above the stored ones; with
    ``null_keys`` it also keeps its rows without a key.
    """

    partition: str | None = None
    key: str | None = None
    newer_only: bool = False
    null_keys: bool = False


LOADS = {
    "bronze_matches": Load("file_date"),
    "bronze_players": Load("file_date"),
    "bronze_leaderboards": Load(),
    "bronze_statgroups": Load(),
    "silver_matches": Load("file_date", "game_id", newer_only=True),
    "silver_player_matches": Load("file_date", "id", newer_only=True),
    "silver_player_stats": Load(),
    "dim_civ": Load(key="civ_pk"),
    "dim_date": Load(key="date_pk"),
    "dim_match": Load("file_date", "match_pk", newer_only=True, null_keys=True),
    "dim_player": Load(),
    "fact_player_matches": Load("file_date", "fact_pk", newer_only=True, null_keys=True),
}
STAR_TABLES = list(LOADS)


class Warehouse:
    """Table paths of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.schemas: dict[str, StructType] = {}  # of the tables that this run writes
        self.rows: dict[str, int] = {}  # of those that it writes whole, counted while they are written

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def read(self, name: str) -> DataFrame:
        if name in self.schemas:
            return read_stored(self.spark, self.path(name), self.schemas[name])
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return table_exists(self.spark, self.path(name))

    def staging(self) -> str:
        return os.path.join(self.root, "_staging")


def load_table(wh: Warehouse, name: str, model: DataFrame, as_of: dt.date) -> None:
    """Write ``model`` into its table, then run and store the table's checks."""
    how = LOADS[name]
    wh.schemas[name] = model.schema
    wh.rows.pop(name, None)
    stored = wh.exists(name)
    if stored:
        check_schema(wh.read(name).schema, model.schema)
        if how.newer_only:
            model = above_watermark(model, high_watermark(wh.read(name)), "file_date",
                                    how.key if how.null_keys else None)
    written = None if stored and how.key else Observation(name)
    if written:
        model = model.observe(written, F.count(F.lit(1)).alias("rows"))
    if how.key:
        merge_upsert(wh.spark, model, wh.path(name), how.key, wh.staging(), how.partition)
    else:
        replace_table(model, wh.path(name), how.partition)
    if written:
        wh.rows[name] = written.get["rows"]
    replace_table(checks_report({name: wh.read(name)}, as_of),
                  wh.path(os.path.join("_checks", f"loaded={name}")))


def refresh_star(spark: SparkSession, root: str, warehouse: str, env: str = DEFAULT_ENV,
                 as_of: dt.date = DEFAULT_AS_OF,
                 window: tuple[dt.date | None, dt.date | None] | None = None) -> DataFrame:
    """Load raw tables under ``root`` into ``warehouse``; return ``table_name, rows``."""
    return table_counts(load_star(Layers(spark, root, env, as_of, window), warehouse))


def load_star(L: Layers, warehouse: str) -> Warehouse:
    """Write every table of the star, each from the stored tables that it builds on."""
    spark, as_of = L.spark, L.as_of
    wh = Warehouse(spark, warehouse)
    for name in STAR_TABLES:
        if wh.exists(name):
            wh.schemas[name] = L.table(name).schema
            check_schema(wh.read(name).schema, wh.schemas[name])

    def load(name: str, model: DataFrame) -> None:
        load_table(wh, name, model, as_of)

    for name in ("bronze_matches", "bronze_players", "bronze_leaderboards", "bronze_statgroups"):
        load(name, L.table(name))
    load("silver_matches", silver.silver_matches(wh.read("bronze_matches")))
    load("silver_player_matches", silver.silver_player_matches(wh.read("bronze_players")))
    load("silver_player_stats", silver.silver_player_stats(
        wh.read("bronze_leaderboards"), wh.read("bronze_statgroups"), L.country_codes))
    load("dim_civ", gold.dim_civ(wh.read("bronze_players"), as_of))
    load("dim_date", gold.dim_date(gold.date_spine(spark)))
    load("dim_match", gold.dim_match(wh.read("silver_matches"), as_of))
    load("dim_player", gold.dim_player(wh.read("silver_player_stats"), as_of))
    load("fact_player_matches", gold.fact_player_matches(
        wh.read("silver_player_matches"), broadcast_if_small(wh.read("dim_civ")), wh.read("dim_match"),
        wh.read("dim_player"), wh.read("dim_date"), as_of))
    return wh


def table_counts(wh: Warehouse) -> DataFrame:
    """``table_name, rows`` of every star table in the warehouse."""
    counted = wh.spark.createDataFrame(list(wh.rows.items()), "table_name string, rows bigint")
    others = [wh.read(n).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), "rows") for n in STAR_TABLES if n not in wh.rows]
    return reduce(lambda a, b: a.unionByName(b), others, counted)


def stored_checks(spark: SparkSession, warehouse: str) -> DataFrame:
    """The data checks recorded by the last load, one row per check; ``loaded`` names the table."""
    return spark.read.parquet(os.path.join(warehouse, "_checks"))
