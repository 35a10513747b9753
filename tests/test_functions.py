"""Column functions on hand-built rows, including the warehouse's odd rules."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from ladderlake.functions import (date_key, decimal_to_long, duration_exact_secs,
                                  duration_prefix_secs, epoch_to_timestamp, file_date_of,
                                  round_half_up_long, surrogate_key, to_array, to_decimal2,
                                  week_start)
from ladderlake.models.gold import date_spine, dim_date


def one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).collect()[0]["x"]


def test_surrogate_keys_match_known_hashes(spark):
    df = spark.createDataFrame([(1, 10, "MATCH_DUMPS", "franks")], "g long, p long, s string, c string")
    row = df.select(surrogate_key("g", "p").alias("fact"), surrogate_key("g", "s").alias("match"),
                    surrogate_key(F.lit(10).cast("long"), F.lit("LADDER_API")).alias("player"),
                    surrogate_key("c").alias("civ")).collect()[0]
    assert row["fact"] == "3138dc3380290b0b7c55d5fe7a2979b5"
    assert row["match"] == "00982d3b40bdf4bf3652c1fb37f46025"
    assert row["player"] == "8e6440179ed7d6510a11a83dc3e8ec0b"
    assert row["civ"] == "90c649c67e8b48681108548b1579d2e9"


def test_surrogate_key_with_null_part_is_null(spark):
    df = spark.createDataFrame([(None, 10)], "g long, p long")
    assert df.select(surrogate_key("g", "p")).collect()[0][0] is None


def test_duration_prefix_rule_and_exact_seconds(spark):
    rows = [(754_000_000_000,), (12_345_000_000_000,), (2_400_000_000_000,), (5,)]
    df = spark.createDataFrame(rows, "d long")
    out = df.select(duration_prefix_secs("d").alias("p"), duration_exact_secs("d").alias("e")).collect()
    assert [(r.p, r.e) for r in out] == [(7540, 754), (1234, 12345), (2400, 2400), (5, 0)]


def test_rounding_half_away_from_zero_and_nan(spark):
    df = spark.createDataFrame([(1000.5,), (-2.5,), (12.5,), (float("nan"),), (None,)], "x double")
    out = [r[0] for r in df.select(round_half_up_long("x")).collect()]
    assert out == [1001, -3, 13, None, None]
    dec = [r[0] for r in df.select(decimal_to_long(to_decimal2("x"))).collect()]
    assert dec == [1001, -3, 13, None, None]


def test_decimal_two_places(spark):
    df = spark.createDataFrame([(879.3333333333334,), (1000.125,), (float("nan"),)], "x double")
    out = [r[0] for r in df.select(to_decimal2("x")).collect()]
    assert [None if v is None else float(v) for v in out] == [879.33, 1000.13, None]


def test_file_date_from_path(spark):
    df = spark.createDataFrame([("prod/matches/2024-01-14/2024-01-14_matches.parquet",),
                                ("broken",), (None,)], "p string")
    out = [r[0] for r in df.select(file_date_of("p")).collect()]
    assert out == [dt.date(2024, 1, 14), None, None]


def test_week_start_is_the_sunday_on_or_before(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 7),),
                                (dt.date(2023, 1, 8),)], "d date")
    assert [r[0] for r in df.select(week_start("d")).collect()] == [
        dt.date(2023, 1, 1), dt.date(2023, 1, 1), dt.date(2023, 1, 8)]


def test_epoch_seconds_to_utc_timestamp(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        value = one(spark, epoch_to_timestamp("e"), "e long", 1712000000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert value == dt.datetime(2024, 4, 1, 19, 33, 20)


def test_to_array_wraps_text_without_parsing(spark):
    df = spark.createDataFrame([('{"a": 1}',), (None,)], "s string")
    assert [r[0] for r in df.select(to_array("s")).collect()] == [['{"a": 1}'], None]


def test_calendar_has_every_day_with_monday_zero(spark):
    days = dim_date(date_spine(spark))
    assert days.count() == 3653
    first = days.where(F.col("date") == F.lit(dt.date(2023, 1, 1))).collect()[0]
    assert first.date_pk == 20230101 and first.day_of_week == 6 and first.is_weekend
    monday = days.where(F.col("date_pk") == 20230102).collect()[0]
    assert monday.day_of_week == 0 and not monday.is_weekend
    assert days.select(date_key(F.lit(dt.date(2029, 12, 31)))).first()[0] == 20291231
    assert not math.isnan(float(first.year))
