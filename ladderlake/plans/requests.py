"""Planning the extraction requests: weekly dumps and ladder page offsets.

Both plans are DataFrames, so the requests can be fanned out to executors (one task
per partition of requests) instead of being fetched one by one from a single process.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.functions import lit_date

DEFAULT_DATASETS = ("matches", "players")
# A missing start falls back to this many days before the run date, a missing end to one day.
START_BACKDATE_DAYS = 90
END_BACKDATE_DAYS = 1
LADDER_PAGE_SIZE = 100


def resolve_window(control: DataFrame, env: str, as_of: dt.date) -> DataFrame:
    """``start_date, end_date`` of ``env``: the control bounds, or run-date defaults when NULL."""
    return control.where(F.col("environment") == F.lit(env)).select(
        F.coalesce("load_start_date", F.date_sub(lit_date(as_of), START_BACKDATE_DAYS))
        .alias("start_date"),
        F.coalesce("load_end_date", F.date_sub(lit_date(as_of), END_BACKDATE_DAYS))
        .alias("end_date"))


def whole_weeks(start: Column, end: Column) -> Column:
    """Sundays of every Sunday-to-Saturday week with ``start <= Sunday`` and ``Saturday <= end``.

    An empty array when no whole week fits or a bound is NULL.
    """
    first_sunday = F.next_day(F.date_sub(start, 1), "Sun")
    last_sunday = F.date_sub(F.next_day(end, "Sat"), 13)
    return F.when(first_sunday <= last_sunday,
                  F.sequence(first_sunday, last_sunday, F.expr("INTERVAL 7 DAYS"))
                  ).otherwise(F.array().cast("array<date>"))


def week_requests(ranges: DataFrame, datasets=DEFAULT_DATASETS) -> DataFrame:
    """One request per whole week of each range and dataset, with the dump's name and path."""
    weeks = ranges.select(F.explode(whole_weeks(F.col("start_date"), F.col("end_date")))
                          .alias("week_start"))
    weeks = weeks.withColumn("week_end", F.date_add("week_start", 6))
    query = F.concat(F.date_format("week_start", "yyyy-MM-dd"), F.lit("_"),
                     F.date_format("week_end", "yyyy-MM-dd"))
    out = weeks.select("week_start", "week_end", query.alias("query_str"),
                       F.explode(F.array(*[F.lit(d) for d in datasets])).alias("dataset"))
    return out.select("week_start", "week_end", "query_str", "dataset",
                      F.concat(F.date_format("week_start", "yyyy-MM-dd"), F.lit("_"),
                               F.col("dataset")).alias("name"),
                      F.concat(F.col("query_str"), F.lit("/"), F.col("dataset"),
                               F.lit(".parquet")).alias("path"))


def plan_dump_weeks(control: DataFrame, env: str, as_of: dt.date,
                    datasets=DEFAULT_DATASETS) -> DataFrame:
    return week_requests(resolve_window(control, env, as_of), datasets)


def ladder_offsets(spark: SparkSession, rank_total: int,
                   page_size: int = LADDER_PAGE_SIZE) -> DataFrame:
    """Planned page requests ``page_no, start`` while ``start <= rank_total + page_size``.

    One page past the end is always planned, as the endpoint is read until it
    answers with empty arrays.
    """
    pages = (max(rank_total, 0) + page_size - 1) // page_size + 1
    return spark.range(1, pages + 1).select(
        F.col("id").alias("page_no"), ((F.col("id") - 1) * page_size + 1).alias("start"))
