"""Physical-plan properties: pruning, broadcasts and no Python in the models."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from conftest import data_dir

from ladderlake.models import bronze
from ladderlake.models.layers import Layers
from ladderlake.sinks import land_partitioned
from ladderlake.sources.tables import read_dumps, read_landing


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_window_prunes_landed_weeks(spark):
    landing = os.path.join(tempfile.mkdtemp(prefix="landing-"), "matches")
    land_partitioned(read_dumps(spark, data_dir("sf0.001"), "match_dumps"), landing, "file_date")
    raw = bronze.raw_matches(read_landing(spark, landing), dt.date(2024, 1, 7), dt.date(2024, 1, 28))
    plan = plan_of(raw)
    assert "PartitionFilters: [isnotnull(file_date" in plan
    assert "2024-01-07" in plan and "2024-01-28" in plan
    weeks = {r.file_date for r in raw.select("file_date").distinct().collect()}
    assert weeks == {dt.date(2024, 1, 14), dt.date(2024, 1, 21), dt.date(2024, 1, 28)}


def test_missing_window_reads_nothing(spark):
    raw = bronze.raw_matches(read_dumps(spark, data_dir("sf0.001"), "match_dumps"), None, None)
    assert raw.count() == 0
    assert "Scan parquet" not in plan_of(raw)


def test_models_run_no_python(spark):
    layers = Layers(spark, data_dir("sf0.001"))
    for name in ["bronze_matches", "bronze_players", "bronze_leaderboards", "silver_matches",
                 "silver_player_stats", "dim_match", "dim_player", "fact_player_matches"]:
        plan = plan_of(layers.table(name))
        assert "EvalPython" not in plan and "MapInPandas" not in plan, name


def test_calendar_is_broadcast_into_the_fact(spark):
    plan = plan_of(Layers(spark, data_dir("sf0.001")).fact_player_matches)
    assert "BroadcastExchange" in plan


def test_scans_read_only_needed_columns(spark):
    from ladderlake.jobs import landing
    df = landing.profile_id_quality_by_week(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<profile_id:double,rsrc:string>" in plan


def test_reports_slice_by_dimension_columns(spark):
    from ladderlake.jobs import reports
    root = data_dir("sf0.01")
    whole = reports.civ_performance(spark, root)
    one_map = reports.civ_performance(spark, root, matches_where="map = 'arid_steppe'")
    assert one_map.agg({"games": "sum"}).first()[0] < whole.agg({"games": "sum"}).first()[0]
    top = reports.top_players(spark, root, k=5, where="country_name <> 'Unknown'")
    assert all(r.country_name != "Unknown" for r in top.collect())
    picks = reports.counter_picks(spark, root, players_where="current_rating >= 1000")
    assert picks.count() >= 0
