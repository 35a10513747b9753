"""The whole project in one run: load window, landings, star and data checks.

Each stage reads what earlier ones stored, never the source tables again, so star and checks hold
just the landed weeks and pages. Rejected pages, missing weeks and failed checks are logged and
counted; they don't stop the run. Into the same folder, a second run stores the same again.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.audits.landing import match_row_invalid, player_row_invalid
from ladderlake.models.layers import DEFAULT_AS_OF, DEFAULT_ENV, LandedLayers
from ladderlake.models.pipeline import STAR_TABLES, load_star, stored_checks
from ladderlake.operators.filters import load_bounds
from ladderlake.plans.requests import END_BACKDATE_DAYS, START_BACKDATE_DAYS
from ladderlake.quality.report import quality_report
from ladderlake.sinks import replace_table, store_window
from ladderlake.sources import ingest
from ladderlake.sources.tables import read_table

log = logging.getLogger(__name__)


def _land_dumps(spark: SparkSession, root: str, landing: str, dataset: str, control: DataFrame, env: str) -> int:
    """Land the window's weekly dumps; return the rows landed."""
    table, invalid = {"matches": ("match_dumps", match_row_invalid()),
                      "players": ("player_dumps", player_row_invalid())}[dataset]
    weeks = ingest.window_weeks(spark, *load_bounds(control, env))
    status = ingest.ingest_dumps(read_table(spark, root, table), weeks, os.path.join(landing, dataset),
                                 dataset, invalid).collect()  # one row per week
    for week in status:
        if week["status"] == "skipped":
            log.warning("no %s dump for the week of %s", dataset, week["week_start"])
    return sum(week["rows_landed"] for week in status)


def run(spark: SparkSession, root: str, store: str, env: str = DEFAULT_ENV,
        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run all stages over the source tables in ``root``, storing under ``store``.

    Returns ``position, stage, items``: control rows updated, catalogs accepted, page documents, match and
    player rows landed, fact rows loaded, and checks failed. The folder then holds ``control``,
    ``landing``, ``warehouse`` and the report of all data checks, ``checks``.
    """
    landing, control_path = os.path.join(store, "landing"), os.path.join(store, "control")
    items = {"window": store_window(
        read_table(spark, root, "load_control"), env, as_of - dt.timedelta(days=START_BACKDATE_DAYS),
        as_of - dt.timedelta(days=END_BACKDATE_DAYS), control_path)}
    control = spark.read.parquet(control_path)

    catalog = read_table(spark, root, "dump_catalog")
    ingest.ingest_dump_catalog(catalog, os.path.join(landing, "catalog"))
    items["catalog"] = ingest.accepted_catalogs(catalog).count()

    verdicts = ingest.ingest_ladder_pages(read_table(spark, root, "ladder_pages"), os.path.join(landing, "ladder"))
    rejected = verdicts.where("NOT accepted").count()
    if rejected:
        log.warning("%d ladder responses break their contract", rejected)
    layers = LandedLayers(spark, root, landing, control, env, as_of)
    items["ladder"] = layers.ladder.documents.count()

    for dataset in ("matches", "players"):
        items[dataset] = _land_dumps(spark, root, landing, dataset, control, env)

    warehouse = load_star(layers, os.path.join(store, "warehouse"))
    items["star"] = warehouse.read("fact_player_matches").count()

    checks = os.path.join(store, "checks")
    replace_table(quality_report({name: warehouse.read(name) for name in STAR_TABLES}, as_of,
                                 stored_checks(spark, warehouse.root)), checks)
    failed = spark.read.parquet(checks).where(F.col("status") == "fail")
    items["checks"] = failed.count()
    if items["checks"]:
        log.warning("%d data checks failed", items["checks"])
    return spark.createDataFrame([(i, *item) for i, item in enumerate(items.items(), 1)],
                                 "position bigint, stage string, items bigint")
