"""Jobs that run the whole project, keep histories, follow the ladder live and rate over time.

Each takes ``(spark, root)`` plus keyword parameters. Those that write do so under ``store``, or in a
fresh folder of the session's shared work folder.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.models import gold, history, project, views
from ladderlake.models.layers import DEFAULT_AS_OF, DEFAULT_ENV, Layers
from ladderlake.models.pipeline import Warehouse, load_table
from ladderlake.operators.dedup import latest_by_key
from ladderlake.operators.filters import load_bounds
from ladderlake.ratings import glicko, patches
from ladderlake.reports import activity, star
from ladderlake.session import cut_lineage, new_run_dir
from ladderlake.sinks import land_partitioned, merge_upsert, replace_table, store_window
from ladderlake.sources import ingest
from ladderlake.sources.ladder import LadderResponses
from ladderlake.sources.tables import INPUT_SCHEMAS, read_dumps, read_table
from ladderlake.streaming import ladder, results


def end_to_end_refresh(spark: SparkSession, root: str, env: str = DEFAULT_ENV, as_of: dt.date = DEFAULT_AS_OF,
                       store: str | None = None) -> DataFrame:
    """Window, landings, star and checks in one run, each stage reading what earlier ones stored."""
    return project.run(spark, root, store or new_run_dir(spark, "project"), env, as_of)


def dim_player_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of every ladder player."""
    return history.player_history(LadderResponses(read_table(spark, root, "ladder_pages")),
                                  read_table(spark, root, "country_codes"))


def backfill_late_weeks(spark: SparkSession, root: str, env: str = DEFAULT_ENV, store: str | None = None) -> DataFrame:
    """Repair both history tables after weeks that landed late, and report their rows per week."""
    store = store or new_run_dir(spark, "histories")
    layers, out = Layers(spark, root, env), None
    for name, key, dumps in (("silver_matches", "game_id", layers.match_dumps),
                             ("silver_player_matches", "id", layers.player_dumps)):
        weeks = history.backfill(spark, layers.table(name), dumps, key, os.path.join(store, name))
        weeks = weeks.select(F.lit(name).alias("table_name"), "*")
        out = weeks if out is None else out.unionByName(weeks)
    return out


#: The weekly histories and the star tables that are built from them.
HISTORIES = {"silver_matches": "game_id", "silver_player_matches": "id"}
BUILT_ON_HISTORIES = ["dim_match", "fact_player_matches"]


def withdraw_week(spark: SparkSession, root: str, env: str = DEFAULT_ENV, week: dt.date = dt.date(2024, 3, 10),
                  as_of: dt.date = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Take a faulty week back out of both histories and of the star built on them.

    Returns each table's rows per file date before and after.
    """
    store = store or new_run_dir(spark, "withdrawn")
    layers = Layers(spark, root, env, as_of, materialize=True)
    path = lambda name: os.path.join(store, name)
    stored = lambda name: spark.read.parquet(path(name))

    def per_week(column: str) -> DataFrame:
        """Builds and stores the star tables from the histories, and counts all four."""
        replace_table(gold.dim_match(stored("silver_matches"), as_of), path("dim_match"), "file_date")
        replace_table(gold.fact_player_matches(stored("silver_player_matches"), layers.dim_civ, stored("dim_match"),
                                               layers.dim_player, layers.dim_date, as_of), path("fact_player_matches"), "file_date")
        counts = [stored(name).groupBy("file_date").agg(F.count(F.lit(1)).alias(column))
                  .select(F.lit(name).alias("table_name"), "*") for name in [*HISTORIES, *BUILT_ON_HISTORIES]]
        return cut_lineage(reduce(DataFrame.unionByName, counts))

    resent = {}
    for name, key in HISTORIES.items():
        single, resent[name] = history.split_resent(layers.table(name), key)
        newest = latest_by_key(resent[name], [key], ["file_date"])
        replace_table(single.unionByName(newest), path(name), "file_date")
    before = per_week("rows_before")
    for name, key in HISTORIES.items():
        history.withdraw_week(spark, resent[name], path(name), key, week, path("_staging"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return before.join(per_week("rows_after"), ["table_name", "file_date"], "full").select(
        "table_name", "file_date", count("rows_before"), count("rows_after"))


def stream_ladder_standings(spark: SparkSession, root: str) -> DataFrame:
    """The current standing of every ladder group, kept by a stream of page responses."""
    run = new_run_dir(spark, "stream-ladder")
    landing, published = os.path.join(run, "landing"), os.path.join(run, "published")
    read_table(spark, root, "ladder_pages").write.parquet(landing)
    ladder.stream_standings(spark, landing, published, os.path.join(run, "checkpoint"))
    return ladder.current_standings(spark, published)


def stream_game_results(spark: SparkSession, root: str) -> DataFrame:
    """The result of every decided ranked 1v1 game, kept by a stream of match and player files."""
    run = new_run_dir(spark, "stream-results")
    landing, published = os.path.join(run, "landing"), os.path.join(run, "published")
    for dataset, table in (("matches", "match_dumps"), ("players", "player_dumps")):
        land_partitioned(read_dumps(spark, root, table), os.path.join(landing, dataset), "file_date")
    results.stream_results(spark, landing, published, os.path.join(run, "checkpoint"))
    return results.current_results(spark, published)


def weekly_player_ratings(spark: SparkSession, root: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Rating and deviation of every ranked 1v1 player after each week with a game."""
    layers = Layers(spark, root, env)
    return glicko.weekly_ratings(layers.dim_match, layers.silver_player_matches)


def civ_strength_by_patch(spark: SparkSession, root: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Civ strengths with standard errors in every game patch."""
    layers = Layers(spark, root, env)
    return patches.civ_strength_by_patch(layers.fact_player_matches, layers.dim_match, layers.dim_civ)


def team_civ_pairs(spark: SparkSession, root: str, env: str = DEFAULT_ENV) -> DataFrame:
    """How civs do together on one team, against what they achieve on their own."""
    layers = Layers(spark, root, env)
    return activity.team_civ_pairs(layers.bronze_matches, layers.bronze_players)


def fill_civ_traits(spark: SparkSession, root: str, env: str = DEFAULT_ENV, as_of: dt.date = DEFAULT_AS_OF,
                    warehouse: str | None = None) -> DataFrame:
    """Store the civ dimension, then update it with each civ's strengths and weaknesses."""
    layers = Layers(spark, root, env, as_of)
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "warehouse"))
    load_table(wh, "dim_civ", layers.dim_civ, as_of)
    filled = star.civ_traits(layers.fact_player_matches, wh.read("dim_civ"))
    merge_upsert(spark, filled, wh.path("dim_civ"), "civ_pk", wh.staging())
    return spark.read.parquet(wh.path("dim_civ"))


def publish_raw_views(spark: SparkSession, root: str, env: str = DEFAULT_ENV,
                      from_date: dt.date = dt.date(2024, 1, 7), to_date: dt.date = dt.date(2024, 1, 28)) -> DataFrame:
    """Land all raw data, publish it by name, and count the views' rows before and after the load window changes."""
    run = new_run_dir(spark, "views")
    landing, control = os.path.join(run, "landing"), os.path.join(run, "control")
    for dataset, table in (("matches", "match_dumps"), ("players", "player_dumps")):
        land_partitioned(read_dumps(spark, root, table), os.path.join(landing, dataset), "file_date")
    ingest.ingest_ladder_pages(read_table(spark, root, "ladder_pages"), os.path.join(landing, "ladder"))
    windows = read_table(spark, root, "load_control")
    replace_table(windows, control)
    names = views.publish(spark, landing, control, env)
    count = lambda: [spark.table(name).count() for name in names]
    before = count()
    store_window(windows, env, from_date, to_date, control)
    return spark.createDataFrame(list(zip(names, before, count())), "view_name string, rows_before bigint, rows_after bigint")


def read_player_landing(spark: SparkSession, root: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Land the window's player dumps, each week with its own id type, and read them back as one table."""
    landing = os.path.join(new_run_dir(spark, "landing"), env, "players")
    weeks = ingest.window_weeks(spark, *load_bounds(read_table(spark, root, "load_control"), env))
    dumps = read_dumps(spark, root, "player_dumps").join(
        F.broadcast(weeks.withColumnRenamed("week_start", "file_date")), "file_date", "left_semi")  # one row per week
    ingest.land_by_id_type(dumps, landing, "profile_id")
    return ingest.read_mixed_landing(spark, landing, INPUT_SCHEMAS["player_dumps"], "profile_id")
