"""Jobs that write: the whole star load, the incremental reload and the file streams.

Each run writes under a fresh folder of the session's shared work folder
(``spark.checkpoint.dir``) and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.models.layers import DEFAULT_AS_OF, DEFAULT_ENV
from ladderlake.models.pipeline import refresh_star as load_star
from ladderlake.operators.filters import load_bounds
from ladderlake.session import new_run_dir
from ladderlake.sources.tables import read_dumps, read_table
from ladderlake.streaming import files as ST

# How far before the window's end the first of the two incremental loads stops.
INCREMENTAL_HOLDBACK_DAYS = 28


def refresh_star(spark: SparkSession, root: str, env: str = DEFAULT_ENV,
                 as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """First load of an empty warehouse; rows written per table."""
    return load_star(spark, root, new_run_dir(spark, "warehouse"), env, as_of)


def refresh_star_incremental(spark: SparkSession, root: str, env: str = DEFAULT_ENV,
                             as_of: dt.date = DEFAULT_AS_OF,
                             holdback_days: int = INCREMENTAL_HOLDBACK_DAYS) -> DataFrame:
    """Load with the window's last weeks held back, then again with the whole window.

    Output ``table_name, rows_first_load, rows_second_load``: history tables grow by
    the newer weeks and upserted rows; replaced tables reflect the second load only.
    """
    start, end = load_bounds(read_table(spark, root, "load_control"), env)
    warehouse = new_run_dir(spark, "warehouse")
    early_end = None if end is None else end - dt.timedelta(days=holdback_days)
    first = load_star(spark, root, warehouse, env, as_of, (start, early_end)).collect()
    second = load_star(spark, root, warehouse, env, as_of, (start, end))
    before = spark.createDataFrame([(r["table_name"], r["rows"]) for r in first],
                                   "table_name string, rows_first_load bigint")
    return before.join(second.withColumnRenamed("rows", "rows_second_load"), "table_name")


def _stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    run = new_run_dir(spark, f"stream-{table}")
    landing, sink = os.path.join(run, "landing"), os.path.join(run, "table")
    dumps = read_dumps(spark, root, table)
    ST.land_files(dumps, landing)
    ST.stream_files(spark, landing, ST.landed_schema(spark, landing), sink,
                    os.path.join(run, "checkpoint"))
    columns = [c for c in dumps.columns if c != "file_date"] + ["file_date"]
    return spark.read.parquet(sink).select(*columns)


def stream_match_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landed match file appended once by a restartable file stream."""
    return _stream(spark, root, "match_dumps")


def stream_player_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landed player file appended once by a restartable file stream."""
    return _stream(spark, root, "player_dumps")


def stream_civ_pick_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running civ pick counts per weekly file, kept in stream state and published per batch."""
    run = new_run_dir(spark, "stream-civ-picks")
    landing, published = os.path.join(run, "landing"), os.path.join(run, "counts")
    ST.land_files(read_dumps(spark, root, "player_dumps"), landing)
    ST.stream_pick_counts(spark, landing, ST.landed_schema(spark, landing), published,
                          os.path.join(run, "checkpoint"))
    return ST.current_pick_counts(spark, published).select(
        "file_date", "civ", F.col("picks").cast("long").alias("picks"))
