"""Jobs over the landed inputs: audits, extraction planning, ingest and the control table.

Jobs that write (ingest, the control-table update) write under a fresh folder of the
session's shared work folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.audits import landing as AU
from ladderlake.functions import file_date_of
from ladderlake.models.layers import DEFAULT_AS_OF, DEFAULT_ENV, Layers
from ladderlake.operators.filters import load_bounds
from ladderlake.plans import requests as PL
from ladderlake.session import new_run_dir
from ladderlake.sinks import store_window
from ladderlake.sources import ingest as IN
from ladderlake.sources import ladder
from ladderlake.sources.tables import INPUT_SCHEMAS, read_landing, read_table

log = logging.getLogger(__name__)


def _L(spark, root, env=DEFAULT_ENV) -> Layers:
    return Layers(spark, root, env)


# audits
def match_row_violations(spark: SparkSession, root: str) -> DataFrame:
    return AU.match_row_violations(read_table(spark, root, "match_dumps"))


def player_row_violations(spark: SparkSession, root: str) -> DataFrame:
    return AU.player_row_violations(read_table(spark, root, "player_dumps"))


def ladder_page_rejects(spark: SparkSession, root: str) -> DataFrame:
    return ladder.page_rejects(read_table(spark, root, "ladder_pages"))


def duration_prefix_audit(spark: SparkSession, root: str) -> DataFrame:
    return AU.duration_prefix_audit(read_table(spark, root, "match_dumps"))


def landing_watermarks(spark: SparkSession, root: str) -> DataFrame:
    return AU.landing_watermarks(read_table(spark, root, "match_dumps"),
                                 read_table(spark, root, "player_dumps"),
                                 read_table(spark, root, "ladder_pages"))


def late_week_audit(spark: SparkSession, root: str) -> DataFrame:
    return AU.late_week_audit(read_table(spark, root, "match_dumps"),
                              read_table(spark, root, "player_dumps"))


def duplicate_dump_rows(spark: SparkSession, root: str) -> DataFrame:
    return AU.duplicate_dump_rows(read_table(spark, root, "match_dumps"),
                                  read_table(spark, root, "player_dumps"))


def late_match_rows(spark: SparkSession, root: str) -> DataFrame:
    return AU.late_match_rows(read_table(spark, root, "match_dumps"))


def orphan_player_rows(spark: SparkSession, root: str) -> DataFrame:
    return AU.orphan_player_rows(read_table(spark, root, "player_dumps"),
                                 read_table(spark, root, "match_dumps"))


def rating_change_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return AU.rating_change_anomalies(read_table(spark, root, "player_dumps"))


def match_result_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return AU.match_result_conflicts(read_table(spark, root, "player_dumps"))


def profile_id_quality_by_week(spark: SparkSession, root: str) -> DataFrame:
    return AU.profile_id_quality_by_week(read_table(spark, root, "player_dumps"))


def catalog_landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The newest catalog's claimed weekly counts against what landed, per week."""
    catalog = read_table(spark, root, "dump_catalog")
    newest = catalog.orderBy(F.desc("fetched_on")).limit(1)
    listed = (newest.select(F.inline("db_dumps"))
              .groupBy(F.col("start_date").alias("week_start"))
              .agg(F.max("num_matches").alias("claimed_matches")))
    matches = (read_table(spark, root, "match_dumps")
               .groupBy(file_date_of("rsrc").alias("week_start"))
               .agg(F.count_distinct("game_id").alias("landed_matches"),
                    F.count(F.lit(1)).alias("_match_rows")))
    players = (read_table(spark, root, "player_dumps")
               .groupBy(file_date_of("rsrc").alias("week_start"))
               .agg(F.count(F.lit(1)).alias("landed_player_rows")))
    weeks = (listed.select("week_start").union(matches.select("week_start"))
             .union(players.select("week_start")).distinct()
             .where(F.col("week_start").isNotNull()))
    out = (weeks.join(listed.withColumn("listed", F.lit(True)), "week_start", "left")
           .join(matches, "week_start", "left").join(players, "week_start", "left"))
    listed_flag = F.coalesce("listed", F.lit(False))
    status = (F.when(F.col("claimed_matches") == 0, "empty")
              .when(listed_flag & F.col("_match_rows").isNull(), "not_landed")
              .when(~listed_flag, "unlisted").otherwise("ok"))
    return out.select("week_start", listed_flag.alias("listed"), "claimed_matches",
                      F.coalesce("landed_matches", F.lit(0)).alias("landed_matches"),
                      F.coalesce("landed_player_rows", F.lit(0)).alias("landed_player_rows"),
                      status.alias("status"))


# planning
def plan_dump_weeks(spark: SparkSession, root: str, env: str = DEFAULT_ENV,
                    as_of: dt.date = DEFAULT_AS_OF, datasets=PL.DEFAULT_DATASETS) -> DataFrame:
    return PL.plan_dump_weeks(read_table(spark, root, "load_control"), env, as_of, datasets)


def plan_ladder_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Planned offset requests from the newest reported rank total, marked when a response is stored."""
    pages = read_table(spark, root, "ladder_pages")
    totals = pages.select("fetched_at", ladder.rank_total("body").alias("t")).where(
        F.col("t").isNotNull())
    newest = totals.agg(F.max_by("t", F.struct("fetched_at", "t")).alias("t")).collect()[0]["t"]
    plan = PL.ladder_offsets(spark, newest or 0)
    stored = pages.select("page_no").distinct().withColumn("fetched", F.lit(True))
    return (plan.join(stored, "page_no", "left")
            .select("page_no", "start", F.coalesce("fetched", F.lit(False)).alias("fetched")))


# ingest
def _ingest_dumps(spark, root, env, dataset, table, invalid, landing=None) -> DataFrame:
    start, end = load_bounds(read_table(spark, root, "load_control"), env)
    weeks = IN.window_weeks(spark, start, end)
    landing = landing or os.path.join(new_run_dir(spark, "landing"), env, dataset)
    return IN.ingest_dumps(read_table(spark, root, table), weeks, landing, dataset, invalid)


def ingest_match_dumps(spark: SparkSession, root: str, env: str = DEFAULT_ENV,
                       landing: str | None = None) -> DataFrame:
    """Land the window's weekly match dumps under ``landing`` (a fresh folder by default)."""
    return _ingest_dumps(spark, root, env, "matches", "match_dumps", AU.match_row_invalid(), landing)


def read_match_landing(spark: SparkSession, root: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Land an environment's match dumps and read them back, each row with its week and file."""
    landing = os.path.join(new_run_dir(spark, "landing"), env, "matches")
    ingest_match_dumps(spark, root, env, landing)
    return read_landing(spark, landing, f"{INPUT_SCHEMAS['match_dumps']}, file_date date").select(
        "*", F.col("_metadata.file_path").alias("landing_file"))


def ingest_player_dumps(spark: SparkSession, root: str, env: str = DEFAULT_ENV) -> DataFrame:
    return _ingest_dumps(spark, root, env, "players", "player_dumps", AU.player_row_invalid())


def ingest_ladder_pages(spark: SparkSession, root: str) -> DataFrame:
    landing = os.path.join(new_run_dir(spark, "landing"), "ladder")
    return IN.ingest_ladder_pages(read_table(spark, root, "ladder_pages"), landing)


def ingest_dump_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Land the fetched catalogs and return their entries; empty dumps are logged as a warning."""
    landing = os.path.join(new_run_dir(spark, "landing"), "catalog")
    entries = IN.ingest_dump_catalog(read_table(spark, root, "dump_catalog"), landing)
    empty = entries.where("is_empty").count()
    if empty:
        log.warning("%d entries of the dump catalog list a week without matches", empty)
    return entries


def set_load_window(spark: SparkSession, root: str, env: str = DEFAULT_ENV,
                    from_date: dt.date = dt.date(2024, 1, 7),
                    to_date: dt.date = dt.date(2024, 1, 28)) -> DataFrame:
    """Update one environment's window in a persisted copy of the control table.

    The number of rows updated is logged.
    """
    path = os.path.join(new_run_dir(spark, "control"), "load_control")
    rows = store_window(read_table(spark, root, "load_control"), env, from_date, to_date, path)
    log.info("load window of %s: %d rows updated", env, rows)
    return spark.read.parquet(path)
