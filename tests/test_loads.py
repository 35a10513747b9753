"""Loading laws: upserts, reruns, incremental loads and restartable streams."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from ladderlake.jobs import landing, models, pipeline
from ladderlake.models import pipeline as loading
from ladderlake.models.pipeline import STAR_TABLES, Warehouse, refresh_star, stored_checks
from ladderlake.sinks import DuplicateKeyError, SchemaChangeError, merge_upsert
from ladderlake.sources.tables import INPUT_SCHEMAS, read_dumps
from ladderlake.streaming import files as ST

D1, D2, D3 = dt.date(2024, 1, 7), dt.date(2024, 1, 14), dt.date(2024, 1, 21)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_upsert_replaces_moves_and_keeps_null_keys(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    path, staging = os.path.join(root, "t"), os.path.join(root, "staging")
    schema = "k long, v string, file_date date"
    first = spark.createDataFrame([(1, "a", D1), (2, "b", D1), (None, "n", D1), (3, "c", D2)], schema)
    merge_upsert(spark, first, path, "k", staging, "file_date")
    # key 1 moves to a later week (its week D1 keeps key 2), key 3 is corrected in place
    batch = spark.createDataFrame([(1, "a2", D3), (3, "c2", D2), (None, "n2", D3), (4, "d", D3)],
                                  schema)
    merge_upsert(spark, batch, path, "k", staging, "file_date")
    out = spark.read.parquet(path)
    assert rows(out, "k", "v") == sorted([(1, "a2"), (2, "b"), (3, "c2"), (4, "d"),
                                          (None, "n"), (None, "n2")], key=repr)
    # every row of week D2 is replaced, so the week keeps only the corrected row
    assert rows(out.where(F.col("file_date") == F.lit(D2)), "k", "v") == [(3, "c2")]


def test_upsert_keeps_rows_without_a_partition_value(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    path, staging = os.path.join(root, "t"), os.path.join(root, "staging")
    schema = "k long, v string, file_date date"
    merge_upsert(spark, spark.createDataFrame([(1, "a", None), (2, "b", D1)], schema), path, "k", staging, "file_date")
    merge_upsert(spark, spark.createDataFrame([(3, "c", None)], schema), path, "k", staging, "file_date")
    assert rows(spark.read.parquet(path), "k", "v") == [(1, "a"), (2, "b"), (3, "c")]


def test_an_empty_window_loads_nothing(spark):
    tables = data_dir("sf0.001")
    assert landing.ingest_match_dumps(spark, tables, env="test").count() == 0
    counts = {r["table_name"]: r["rows"] for r in pipeline.refresh_star(spark, tables, env="test").collect()}
    assert counts["fact_player_matches"] == counts["silver_matches"] == 0


def test_upsert_leaves_emptied_partition_empty(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    path, staging = os.path.join(root, "t"), os.path.join(root, "staging")
    schema = "k long, v string, file_date date"
    merge_upsert(spark, spark.createDataFrame([(1, "a", D1)], schema), path, "k", staging, "file_date")
    merge_upsert(spark, spark.createDataFrame([(1, "b", D2)], schema), path, "k", staging, "file_date")
    assert rows(spark.read.parquet(path), "k", "v", "file_date") == [(1, "b", D2)]


def test_upsert_rejects_schema_change_and_clashing_duplicates(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    path, staging = os.path.join(root, "t"), os.path.join(root, "staging")
    merge_upsert(spark, spark.createDataFrame([(1, "a")], "k long, v string"), path, "k", staging)
    with pytest.raises(SchemaChangeError):
        merge_upsert(spark, spark.createDataFrame([(1, "a", 1)], "k long, v string, extra int"),
                     path, "k", staging)
    with pytest.raises(DuplicateKeyError):
        merge_upsert(spark, spark.createDataFrame([(1, "x"), (1, "y")], "k long, v string"),
                     path, "k", staging)
    # new duplicate keys are all inserted
    merge_upsert(spark, spark.createDataFrame([(5, "x"), (5, "y")], "k long, v string"),
                 path, "k", staging)
    assert rows(spark.read.parquet(path), "k", "v") == [(1, "a"), (5, "x"), (5, "y")]


@pytest.fixture(scope="module")
def loaded(spark):
    root = data_dir("sf0.001")
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    first = {r.table_name: r.rows for r in refresh_star(spark, root, warehouse).collect()}
    return root, warehouse, first


def test_first_load_matches_the_models(spark, loaded):
    from ladderlake.models.layers import Layers
    root, _, first = loaded
    layers = Layers(spark, root)
    for name, n in first.items():
        assert layers.table(name).count() == n, name


def test_checks_are_stored_for_each_table(spark, loaded):
    _, warehouse, _ = loaded
    checks = stored_checks(spark, warehouse)
    assert {r.loaded for r in checks.select("loaded").distinct().collect()} == set(STAR_TABLES)
    assert checks.count() == 30


def test_a_stored_table_is_read_once_for_its_key_and_not_for_its_count(spark, small, tmp_path, monkeypatch):
    scans = {}
    replace = loading.replace_table

    def seen(df, path, partition=None):
        if "_checks" in path:
            scans[path.rpartition("=")[2]] = df._jdf.queryExecution().sparkPlan().toString().count("FileScan")
        replace(df, path, partition)

    monkeypatch.setattr(loading, "replace_table", seen)
    counts = refresh_star(spark, small, str(tmp_path))
    once = ("silver_player_matches", "dim_civ", "dim_date", "dim_match", "dim_player", "fact_player_matches")
    assert [scans[name] for name in once] == [1] * len(once)
    assert scans["silver_matches"] == 3  # landing times, durations and dates
    assert counts.inputFiles() == []
    wh = Warehouse(spark, str(tmp_path))
    assert {r.table_name: r.rows for r in counts.collect()} == {name: wh.read(name).count() for name in STAR_TABLES}


def test_a_model_job_stores_its_table_and_checks(spark, small, tmp_path):
    for job, key in ((models.dim_civ, "civ_pk"), (models.silver_matches, "game_id")):
        stored = str(tmp_path / job.__name__)
        first = rows(job(spark, small, warehouse=stored), *sorted(job(spark, small).columns))
        assert first and key in job(spark, small).columns
        again = job(spark, small, warehouse=stored)
        assert rows(again, *sorted(again.columns)) == first
        checks = stored_checks(spark, stored)
        assert {r.table_name for r in checks.collect()} == {job.__name__}


def test_empty_dumps_are_warned_about(spark, tmp_path, caplog):
    for n, warnings in ((5, 0), (0, 1)):
        folder = tmp_path / str(n)
        spark.createDataFrame([(D1, [(D1, D2, n, 0, "m", "p", "c", "c")], n, 0)], INPUT_SCHEMAS["dump_catalog"]).write.parquet(
            str(folder / "dump_catalog.parquet"))
        landing.ingest_dump_catalog(spark, str(folder))
        assert len(caplog.records) == warnings


def test_a_changed_schema_stops_the_load_before_writing(spark, small, tmp_path):
    stored = str(tmp_path / "warehouse")
    spark.createDataFrame([("x", 1)], "civ_pk string, other int").write.parquet(f"{stored}/dim_civ")
    with pytest.raises(SchemaChangeError):
        refresh_star(spark, small, stored)
    assert [p.name for p in (tmp_path / "warehouse").iterdir()] == ["dim_civ"]


def test_rerun_changes_nothing_but_null_keys(spark, loaded):
    root, warehouse, first = loaded
    wh = Warehouse(spark, warehouse)
    names = ("silver_matches", "silver_player_matches", "dim_civ", "dim_match",
             "fact_player_matches")
    before = {n: rows(wh.read(n), *sorted(wh.read(n).columns)) for n in names}
    null_keys = (wh.read("dim_match").where(F.col("match_pk").isNull()).count()
                 + wh.read("fact_player_matches").where(F.col("fact_pk").isNull()).count())
    again = {r.table_name: r.rows for r in refresh_star(spark, root, warehouse).collect()}
    assert sum(again.values()) == sum(first.values()) + null_keys
    if null_keys == 0:
        assert again == first
        for n in names:
            assert rows(wh.read(n), *sorted(wh.read(n).columns)) == before[n], n


def test_incremental_load_appends_newer_weeks(spark):
    root = data_dir("sf0.001")
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    refresh_star(spark, root, warehouse, window=(dt.date(2024, 1, 7), dt.date(2024, 2, 4)))
    wh = Warehouse(spark, warehouse)
    early = wh.read("silver_matches").agg(F.max("file_date")).collect()[0][0]
    assert early <= dt.date(2024, 2, 4)
    refresh_star(spark, root, warehouse, window=(dt.date(2024, 1, 7), dt.date(2024, 3, 31)))
    late = wh.read("silver_matches")
    assert late.agg(F.max("file_date")).collect()[0][0] > early
    # keys are unique in history after upserting re-sent games
    dup = late.groupBy("game_id").count().where("count > 1").count()
    first_load = tempfile.mkdtemp(prefix="warehouse-")
    refresh_star(spark, root, first_load, window=(dt.date(2024, 1, 7), dt.date(2024, 3, 31)))
    full = Warehouse(spark, first_load).read("silver_matches")
    assert dup <= full.groupBy("game_id").count().where("count > 1").count()
    assert late.select("game_id").distinct().count() == full.select("game_id").distinct().count()


def test_stream_restart_processes_each_file_once(spark):
    root = data_dir("sf0.001")
    dumps = read_dumps(spark, root, "match_dumps")
    dates = sorted(r[0] for r in dumps.select("file_date").distinct().collect())
    run = tempfile.mkdtemp(prefix="stream-")
    landing, sink, ckpt = (os.path.join(run, x) for x in ("landing", "table", "checkpoint"))
    ST.land_files(dumps.where(F.col("file_date").isin(dates[:5])), landing)
    schema = ST.landed_schema(spark, landing)
    ST.stream_files(spark, landing, schema, sink, ckpt, max_files_per_trigger=2)
    # a restart with no new files writes nothing
    ST.stream_files(spark, landing, schema, sink, ckpt)
    assert spark.read.parquet(sink).count() == dumps.where(F.col("file_date").isin(dates[:5])).count()
    ST.land_files(dumps.where(~F.col("file_date").isin(dates[:5])), landing)
    ST.stream_files(spark, landing, schema, sink, ckpt)
    cols = [c for c in dumps.columns]
    got = spark.read.parquet(sink).select(*cols)
    assert got.exceptAll(dumps).count() == 0 and dumps.exceptAll(got).count() == 0


def test_pick_counts_survive_restart_and_late_files(spark):
    root = data_dir("sf0.001")
    dumps = read_dumps(spark, root, "player_dumps")
    dates = sorted(r[0] for r in dumps.select("file_date").distinct().collect())
    run = tempfile.mkdtemp(prefix="stream-")
    landing, published, ckpt = (os.path.join(run, x) for x in ("landing", "counts", "checkpoint"))
    late = dates[3]
    ST.land_files(dumps.where(F.col("file_date") != F.lit(late)), landing)
    schema = ST.landed_schema(spark, landing)
    ST.stream_pick_counts(spark, landing, schema, published, ckpt, max_files_per_trigger=3)
    ST.land_files(dumps.where(F.col("file_date") == F.lit(late)), landing)
    ST.stream_pick_counts(spark, landing, schema, published, ckpt)
    got = ST.current_pick_counts(spark, published)
    want = dumps.groupBy("file_date", "civ").agg(F.count(F.lit(1)).alias("picks"))
    assert rows(got, "file_date", "civ", "picks") == rows(want, "file_date", "civ", "picks")


def test_dated_landing_and_csv_seed(spark):
    from ladderlake.sources.tables import read_csv_seed, read_dated_landing, read_table
    root = tempfile.mkdtemp(prefix="dated-")
    week = os.path.join(root, "prod", "matches", "2024-01-14")
    # landed files hold the dump's own columns; lineage comes from the file itself
    dumps = read_table(spark, data_dir("sf0.001"), "match_dumps").drop("rsrc", "ldts")
    dumps.limit(5).coalesce(1).write.parquet(week)
    back = read_dated_landing(spark, root, dumps.schema)
    assert back.count() == 5
    assert {r.file_date for r in back.select("file_date").collect()} == {D2}
    assert all(r.rsrc.startswith("prod/matches/2024-01-14/") for r in back.select("rsrc").collect())
    # made-up lookup rows: a quoted name with commas and the real code 'na'
    seed = os.path.join(root, "countries.csv")
    with open(seed, "w") as f:
        f.write('Country,Country_code\n"Korea, Republic of",kr\nNamibia,na\n')
    rows = read_csv_seed(spark, seed, "country string, country_code string").collect()
    assert [(r.country, r.country_code) for r in rows] == [("Korea, Republic of", "kr"),
                                                           ("Namibia", "na")]
