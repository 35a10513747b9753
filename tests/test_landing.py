"""Landings read back, and updates of the load window."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import functions as F

from ladderlake.jobs import landing
from ladderlake.sources.tables import MATCH_COLUMNS, read_dumps


def test_a_landing_holds_exactly_the_dumps_of_its_weeks(spark, odd):
    back = landing.read_match_landing(spark, odd)
    weeks = landing.ingest_match_dumps(spark, odd).where("status = 'landed'").select(
        F.col("week_start").alias("file_date"))
    dumps = read_dumps(spark, odd, "match_dumps").join(weeks, "file_date", "left_semi")
    columns = [*MATCH_COLUMNS, "file_date"]
    assert back.columns == [*columns, "landing_file"]
    assert back.count() > 0
    assert back.select(columns).exceptAll(dumps.select(columns)).isEmpty()
    assert dumps.select(columns).exceptAll(back.select(columns)).isEmpty()
    files = back.groupBy("landing_file").agg(F.count_distinct("file_date").alias("n"))
    assert files.where("landing_file IS NULL OR n != 1").isEmpty()


def test_a_landing_without_weeks_is_empty(spark, odd):
    back = landing.read_match_landing(spark, odd, env="test")
    assert back.columns == [*MATCH_COLUMNS, "file_date", "landing_file"]
    assert back.isEmpty()


def test_window_updates_report_their_rows_and_insert_none(spark, small, caplog):
    caplog.set_level(logging.INFO)
    before = {r.environment for r in spark.read.parquet(f"{small}/load_control.parquet").collect()}
    for env, n in (("dev", 1), ("DEV", 0)):
        rows = landing.set_load_window(spark, small, env).collect()
        assert {r.environment for r in rows} == before
        assert sum(r.updated for r in rows) == n
        assert f"{n} rows updated" in caplog.text
    assert all(r.load_end_date == dt.date(2024, 1, 28) for r in rows if r.updated)
