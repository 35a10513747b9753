"""Reading the warehouse's raw inputs.

A *tables folder* holds one Parquet table per input, ``{root}/{name}.parquet``:
``match_dumps``, ``player_dumps``, ``ladder_pages``, ``dump_catalog``,
``country_codes`` and ``load_control``. Dumps may also be read from a *landing*
written by ``ladderlake.sinks.land_dumps``, which is partitioned by ``file_date``
so a load window prunes whole weeks before any file is opened.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.functions import file_date_of
from ladderlake.operators.filters import window_predicate

# Declared schemas of the raw inputs. Reading with them skips footer inference on the
# driver, which matters for folders of many files.
INPUT_SCHEMAS = {
    "match_dumps": (
        "game_id bigint, started_timestamp timestamp_ntz, duration bigint, irl_duration bigint, "
        "map string, leaderboard string, game_type string, game_speed string, "
        "starting_age string, mirror boolean, num_players bigint, patch bigint, "
        "raw_match_type double, replay_enhanced boolean, avg_elo double, team_0_elo double, "
        "team_1_elo double, rsrc string, ldts timestamp_ntz"),
    "player_dumps": (
        "game_id bigint, profile_id double, team bigint, civ string, winner boolean, "
        "old_rating bigint, new_rating bigint, match_rating_diff double, "
        "replay_summary_raw string, rsrc string, ldts timestamp_ntz"),
    "ladder_pages": "page_no bigint, start bigint, fetched_at timestamp_ntz, body string",
    "dump_catalog": (
        "fetched_on date, db_dumps array<struct<start_date: date, end_date: date, "
        "num_matches: bigint, num_players: bigint, matches_url: string, players_url: string, "
        "match_checksum: string, player_checksum: string>>, total_matches bigint, "
        "total_players bigint"),
    "country_codes": "country string, country_code string",
    "load_control": "environment string, load_start_date date, load_end_date date",
}

MATCH_COLUMNS = ["game_id", "started_timestamp", "duration", "irl_duration", "map",
                 "leaderboard", "game_type", "game_speed", "starting_age", "mirror",
                 "num_players", "patch", "raw_match_type", "replay_enhanced", "avg_elo",
                 "team_0_elo", "team_1_elo", "rsrc", "ldts"]
PLAYER_COLUMNS = ["game_id", "profile_id", "team", "civ", "winner", "old_rating",
                  "new_rating", "match_rating_diff", "replay_summary_raw", "rsrc", "ldts"]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An input table read with its declared schema (inferred for other tables)."""
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def with_file_date(df: DataFrame) -> DataFrame:
    """Add ``file_date`` from ``rsrc`` unless the frame already carries it as a partition."""
    if "file_date" in df.columns:
        return df
    return df.withColumn("file_date", file_date_of("rsrc"))


def read_dumps(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """A dump table (``match_dumps`` or ``player_dumps``) with its ``file_date``."""
    return with_file_date(read_table(spark, root, dataset))


def files_of_window(dumps: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Dumps cut to the range of ``rsrc`` that holds the window's files.

    File names stand in the order of their weeks, so two bounds are enough. Unlike a date taken
    from the name, they reach the Parquet scan, which then skips the row groups of other weeks.
    """
    names = dumps.where(window_predicate("file_date", start, end)).agg(F.min("rsrc"), F.max("rsrc")).first()
    if names[0] is None:
        return dumps.where(F.lit(False))
    return dumps.where(F.col("rsrc").between(*names))


def read_landing(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Dumps landed partitioned by ``file_date``; a filter on it prunes partitions.

    A landing without rows has no file, so only a given ``schema`` tells its columns.
    """
    reader = spark.read.option("basePath", path)
    return (reader.schema(schema) if schema else reader).parquet(path)


def relative_path(path: Column, root: str) -> Column:
    """``path`` without the landing root (and without a ``file:`` scheme), e.g.
    ``prod/matches/2024-01-07/2024-01-07_matches.parquet``."""
    prefix = root.rstrip("/") + "/"
    bare = F.regexp_replace(path, r"^file:(//)?", "")
    return F.when(bare.startswith(prefix), F.substring(bare, len(prefix) + 1, 1 << 30)) \
        .otherwise(bare)


def with_file_lineage(df: DataFrame, root: str, source: str) -> DataFrame:
    """Add ``rsrc`` (the file's path under ``root``), ``ldts`` (its modification time) and
    ``source``, from Spark's hidden ``_metadata`` column."""
    return df.select(
        "*", relative_path(F.col("_metadata.file_path"), root).alias("rsrc"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("ldts"),
        F.lit(source).alias("source"))


def read_dated_landing(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Dumps landed as ``{env}/{dataset}/{sunday}/{sunday}_{dataset}.parquet`` files.

    The dated folders are not ``key=value`` partitions, so the files are found
    recursively and each row gets its lineage and the ``file_date`` of its folder.
    """
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)
    lineage = with_file_lineage(df, root, "MATCH_DUMPS")
    return lineage.withColumn("file_date", F.try_to_date(F.try_element_at(
        F.split(F.col("rsrc"), "/"), F.lit(-2))))


def read_csv_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A lookup seed in CSV with a header row; quoted fields may hold commas.

    Only empty fields are NULL, so a code such as ``na`` stays a code.
    """
    return (spark.read.schema(schema).option("header", "true").option("quote", '"')
            .option("escape", '"').option("nullValue", "").option("enforceSchema", "false")
            .csv(path))
