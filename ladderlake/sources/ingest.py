"""Landing fetched data: weekly dumps, ladder pages and the dump catalog.

Dumps are landed unchanged into week-partitioned Parquet, every row checked against
its contract (violations are reported, rows are never dropped). Ladder pages are
landed as one conformed JSON document per page number, only when the whole page
passes its contract. Reruns replace only the partitions they write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ladderlake.plans.requests import whole_weeks
from ladderlake.sinks import land_json, land_partitioned
from ladderlake.sources import ladder
from ladderlake.sources.tables import read_landing, with_file_date

CATALOG_FIELDS = ["start_date", "end_date", "num_matches", "num_players", "matches_url",
                  "players_url", "match_checksum", "player_checksum"]
CATALOG_REQUIRED = ["start_date", "num_matches", "matches_url", "players_url"]


def window_weeks(spark, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Sundays of the whole weeks inside ``[start, end]``; none when a bound is NULL."""
    if start is None or end is None:
        return spark.range(0).select(F.lit(None).cast("date").alias("week_start"))
    return spark.range(1).select(F.explode(whole_weeks(F.lit(start), F.lit(end)))
                                 .alias("week_start"))


def ingest_dumps(dumps: DataFrame, weeks: DataFrame, landing: str, dataset: str,
                 invalid: Column) -> DataFrame:
    """Land the dumps of ``weeks`` under ``landing`` and return one status row per week.

    Rows are written unchanged, partitioned by ``file_date``; a rerun replaces only
    the weeks it lands. ``invalid`` marks rows that break the dataset's contract.
    Status columns: ``week_start, dataset, status, rows_landed, invalid_rows``.
    """
    dumps = with_file_date(dumps)
    source_cols = [c for c in dumps.columns if c != "file_date"]
    chosen = dumps.join(F.broadcast(weeks.select(F.col("week_start").alias("file_date"))),
                        "file_date", "left_semi")
    land_partitioned(chosen.select(*source_cols, "file_date"), landing, "file_date")
    landed = dumps.sparkSession.read.schema(chosen.schema).parquet(landing)  # may hold no file yet
    counts = (landed.join(F.broadcast(weeks.select(F.col("week_start").alias("file_date"))),
                          "file_date", "left_semi")
              .groupBy("file_date")
              .agg(F.count(F.lit(1)).alias("rows_landed"), F.count_if(invalid).alias("invalid_rows")))
    out = weeks.join(counts, weeks["week_start"] == counts["file_date"], "left")
    return out.select(
        "week_start", F.lit(dataset).alias("dataset"),
        F.when(F.col("rows_landed").isNotNull(), "landed").otherwise("skipped").alias("status"),
        F.coalesce("rows_landed", F.lit(0)).cast("long").alias("rows_landed"),
        F.coalesce("invalid_rows", F.lit(0)).cast("long").alias("invalid_rows"))


def whole_ids(c: str) -> Column:
    """Whether a floating id can be stored as an integer without loss."""
    return F.col(c).isNull() | (~F.isnan(c) & (F.col(c) == F.floor(c)) & (F.abs(c) <= 2.0 ** 53))


def land_by_id_type(dumps: DataFrame, landing: str, id_col: str) -> None:
    """Land weekly dumps, storing ``id_col`` as integers in the weeks whose ids are all whole."""
    weeks = dumps.groupBy("file_date").agg(F.bool_and(whole_ids(id_col)).alias("_whole"))
    marked = dumps.join(F.broadcast(weeks), "file_date")  # one row per week
    for whole, kind in ((True, "long"), (False, "double")):
        rows = marked.where(F.col("_whole") == whole).withColumn(id_col, F.col(id_col).cast(kind))
        land_partitioned(rows.select(*dumps.columns), landing, "file_date")


def read_mixed_landing(spark: SparkSession, landing: str, schema: str, id_col: str) -> DataFrame:
    """A landing whose weeks store ``id_col`` as integers or floats, as one table of floats.

    ``stored_type`` tells which. Weeks are grouped by the type in their files, and each group is read with its own.
    """
    weeks = [r[0] for r in read_landing(spark, landing, f"{schema}, file_date date")
             .select("file_date").distinct().collect()]
    paths = {"integer": [], "float": []}
    for week in weeks:
        folder = f"{landing}/file_date={week}"
        stored = spark.read.parquet(folder).schema[id_col].dataType.simpleString()
        paths["integer" if stored == "bigint" else "float"].append(folder)
    columns = spark.createDataFrame([], f"{schema}, file_date date")
    out = columns.withColumn("stored_type", F.lit(""))
    for kind, folders in paths.items():
        if folders:
            own = StructType([StructField(f.name, LongType() if f.name == id_col and kind == "integer" else f.dataType)
                              for f in columns.schema])
            rows = spark.read.schema(own).option("basePath", landing).parquet(*folders)
            out = out.unionByName(rows.withColumn(id_col, F.col(id_col).cast("double"))
                                  .withColumn("stored_type", F.lit(kind)))
    return out


def ingest_ladder_pages(pages: DataFrame, landing: str) -> DataFrame:
    """Land each page number's newest accepted response as JSON; return every verdict.

    Documents hold the declared fields only; when each was fetched is kept beside them.
    """
    responses = ladder.LadderResponses(pages)
    docs = ladder.landed_documents(responses)
    land_json(docs.select("page_no", "document.*"), landing, "page_no")
    times = responses.landed.select("page_no", "fetched_at", F.current_timestamp().alias("landed_at"))
    times.write.mode("append").parquet(ladder.fetch_times_path(landing))
    return responses.verdicts.select("page_no", "fetched_at", "accepted", "reason")


def accepted_catalogs(catalog: DataFrame) -> DataFrame:
    """The fetched catalogs of which no entry lacks a required field."""
    incomplete = F.exists("db_dumps", lambda d: F.greatest(
        *[d[c].isNull() for c in CATALOG_REQUIRED]))
    return catalog.where(~F.coalesce(incomplete, F.lit(False)))


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """One row per listed weekly dump, with ``is_empty``; a catalog with an incomplete entry gives none."""
    rows = accepted_catalogs(catalog).select("fetched_on", F.inline("db_dumps"))
    return rows.select("fetched_on", *CATALOG_FIELDS,
                       (F.col("num_matches") == 0).alias("is_empty"))


def ingest_dump_catalog(catalog: DataFrame, landing: str) -> DataFrame:
    """Land each fetched catalog as one JSON document keyed by fetch date; return its entries."""
    land_json(catalog, landing, "fetched_on")
    return flatten_catalog(catalog)
