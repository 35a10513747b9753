"""Per-key sequential logic (runs, sessions) that survives a key holding a third of the data.

A window partitioned by player would put all of one player's rows in one task. Here
rows are range-partitioned by ``(key, order...)`` instead, so a very active player
spans many partitions, each sorted. Every partition computes its *local* runs or
sessions per key segment in one pandas pass (``mapInPandas``). Only pieces at segment
borders can continue a piece of an earlier partition, and a key has at most one
segment per partition, so resolving continuations needs windows over the per-segment
summaries alone - a table bounded by the number of partitions per key. Pieces that
belong together are then combined with an ordinary (map-side combined) aggregation.

The pieces are stored once before anything is built on them: range borders are sampled, so
computing them again could cut the keys elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.session import cut_lineage

_SEGMENT = "_segment"


def range_segments(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Range-partition by ``key, *order``, sort each partition, and tag it with its index."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order)
    return ranged.withColumn(_SEGMENT, F.spark_partition_id().cast("long"))


def _concat(batches: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    frames = list(batches)
    return pd.concat(frames, ignore_index=True) if frames else None


# ---------------------------------------------------------------- runs (streaks)
RUN_SCHEMA = ("key string, _segment long, run_idx long, value boolean, len long, "
              "is_null_run boolean")


def _local_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pdf = _concat(batches)
    if pdf is None or pdf.empty:
        return
    keys = pdf["key"].to_numpy()
    seg = int(pdf[_SEGMENT].iloc[0])
    is_null = pdf["value"].isna().to_numpy()
    code = np.where(is_null, -1, pdf["value"].fillna(False).astype(bool).astype("int64"))
    new_key = np.r_[True, keys[1:] != keys[:-1]]
    # a NULL row always starts its own piece; equal non-NULL neighbours share a run
    new_run = new_key | is_null | np.r_[True, (code[1:] != code[:-1]) | is_null[:-1]]
    first = np.flatnonzero(new_run)
    lengths = np.diff(np.r_[first, len(pdf)])
    run_key = keys[first]
    key_start = np.r_[True, run_key[1:] != run_key[:-1]]
    idx_in_key = np.arange(len(first)) - np.maximum.accumulate(
        np.where(key_start, np.arange(len(first)), 0))
    yield pd.DataFrame({
        "key": run_key, _SEGMENT: seg, "run_idx": idx_in_key.astype("int64"),
        "value": pd.array(np.where(is_null[first], None, code[first] == 1), dtype="boolean"),
        "len": lengths.astype("int64"), "is_null_run": is_null[first]})


def runs(df: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """Maximal runs of equal non-NULL ``value`` per ``key`` in ``order``; NULL rows break runs.

    Output ``key, value, len, last``: one row per run (NULL rows appear as runs of their
    own with ``value`` NULL and ``len`` 1), ``last`` marking the run holding the key's
    final row.
    """
    rows = df.select(F.col(key).cast("string").alias("key"), *order, F.col(value).alias("value"))
    local = cut_lineage(range_segments(rows, "key", order).select("key", "value", _SEGMENT)
                        .mapInPandas(_local_runs, RUN_SCHEMA))
    # per key segment: its first and last run, whether it is one run, and its run count
    seg = local.groupBy("key", _SEGMENT).agg(
        F.max("run_idx").alias("_last_idx"),
        F.min_by(F.struct("value", "is_null_run"), "run_idx").alias("_first"),
        F.max_by(F.struct("value", "is_null_run"), "run_idx").alias("_last"))
    order_w = Window.partitionBy("key").orderBy(_SEGMENT)
    prev_last = F.lag("_last").over(order_w)
    seg = seg.withColumn("_continues", (
        ~F.col("_first.is_null_run") & prev_last.isNotNull() & ~prev_last["is_null_run"]
        & (prev_last["value"] == F.col("_first.value"))))
    # a segment's own head is its last run unless that run continues into the segment
    own_head = F.when(~(F.col("_continues") & (F.col("_last_idx") == 0)),
                      F.struct(F.col(_SEGMENT).alias("s"), F.col("_last_idx").alias("i")))
    seg = seg.withColumn("_own_head", own_head).withColumn(
        "_inherited", F.last("_own_head", ignorenulls=True).over(
            order_w.rowsBetween(Window.unboundedPreceding, -1)))
    pieces = local.join(seg.select("key", _SEGMENT, "_continues", "_inherited", "_last_idx"),
                        ["key", _SEGMENT])
    continued = F.col("_continues") & (F.col("run_idx") == 0)
    head = F.when(continued, F.col("_inherited")).otherwise(
        F.struct(F.col(_SEGMENT).alias("s"), F.col("run_idx").alias("i")))
    merged = pieces.groupBy("key", head.alias("_run")).agg(
        F.first("value", ignorenulls=True).alias("value"), F.sum("len").alias("len"))
    last_run = merged.groupBy("key").agg(F.max("_run").alias("_run")).withColumn("last", F.lit(True))
    out = merged.join(last_run, ["key", "_run"], "left")
    return out.select(F.col("key"), "value", "len", F.coalesce("last", F.lit(False)).alias("last"))


# ---------------------------------------------------------------- sessions
SESSION_SCHEMA = ("key string, _segment long, piece long, start timestamp_ntz, "
                  "end timestamp_ntz, before timestamp_ntz, games long, wins long")


def _local_sessions(gap_us: int):
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = _concat(batches)
        if pdf is None or pdf.empty:
            return
        keys = pdf["key"].to_numpy()
        start = pdf["start"].to_numpy("datetime64[us]").astype("int64")
        end = pdf["end"].to_numpy("datetime64[us]").astype("int64")
        won = pdf["winner"].fillna(False).astype(bool).to_numpy().astype("int64")
        seg = int(pdf[_SEGMENT].iloc[0])
        new_key = np.r_[True, keys[1:] != keys[:-1]]
        key_id = np.cumsum(new_key) - 1
        # latest end of the earlier rows of the same key within this segment
        lowest = np.iinfo("int64").min
        running = pd.Series(end).groupby(key_id).cummax()
        before = running.groupby(key_id).shift(1, fill_value=lowest).to_numpy("int64")
        opens = new_key | (start > before + gap_us)
        piece_id = np.cumsum(opens) - 1
        firsts = np.flatnonzero(opens)
        games = np.bincount(piece_id).astype("int64")
        win_counts = np.bincount(piece_id, weights=won).astype("int64")
        piece_end = np.full(len(firsts), np.iinfo("int64").min)
        np.maximum.at(piece_end, piece_id, end)
        piece_key = key_id[firsts]
        key_first_piece = np.r_[True, piece_key[1:] != piece_key[:-1]]
        idx = np.arange(len(firsts)) - np.maximum.accumulate(
            np.where(key_first_piece, np.arange(len(firsts)), 0))
        before_first = before[firsts]
        yield pd.DataFrame({
            "key": keys[firsts], _SEGMENT: seg, "piece": idx.astype("int64"),
            "start": start[firsts].astype("datetime64[us]"),
            "end": piece_end.astype("datetime64[us]"),
            "before": pd.Series(before_first.astype("datetime64[us]")).where(
                before_first != lowest),
            "games": games, "wins": win_counts})
    return apply


def sessions(df: DataFrame, key: str, start: str, end: str, tiebreak: str, winner: str,
             gap_minutes: int) -> DataFrame:
    """Play sessions per ``key``: a row opens a new session when it starts more than
    ``gap_minutes`` after the latest ``end`` of the key's earlier rows.

    Output ``key, session_start, session_end, games, wins``.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    rows = df.select(F.col(key).cast("string").alias("key"), F.col(start).alias("start"),
                     F.col(end).alias("end"), F.col(tiebreak).alias("_tb"),
                     F.col(winner).alias("winner"))
    local = cut_lineage(range_segments(rows, "key", ["start", "_tb"])
                        .select("key", "start", "end", "winner", _SEGMENT)
                        .mapInPandas(_local_sessions(gap_us), SESSION_SCHEMA))
    seg = local.groupBy("key", _SEGMENT).agg(F.max("end").alias("_seg_end"))
    order_w = Window.partitionBy("key").orderBy(_SEGMENT)
    seg = seg.withColumn("_carry", F.max("_seg_end").over(
        order_w.rowsBetween(Window.unboundedPreceding, -1)))
    pieces = local.join(seg.select("key", _SEGMENT, "_carry"), ["key", _SEGMENT])
    prior = F.greatest(F.col("_carry"), F.col("before"))
    opens = prior.isNull() | (F.col("start") > F.timestamp_add(
        "MICROSECOND", F.lit(gap_us), prior))
    pieces = pieces.withColumn("_opens", opens)
    # pieces that do not open are a prefix of their segment; they join the last opening
    # piece of the nearest earlier segment that has one
    heads = pieces.groupBy("key", _SEGMENT).agg(
        F.max(F.when(F.col("_opens"), F.col("piece"))).alias("_last_open"))
    heads = heads.withColumn("_own", F.when(F.col("_last_open").isNotNull(), F.struct(
        F.col(_SEGMENT).alias("s"), F.col("_last_open").alias("i"))))
    heads = heads.withColumn("_inherited", F.last("_own", ignorenulls=True).over(
        order_w.rowsBetween(Window.unboundedPreceding, -1)))
    pieces = pieces.join(heads.select("key", _SEGMENT, "_inherited"), ["key", _SEGMENT])
    head = F.when(F.col("_opens"), F.struct(F.col(_SEGMENT).alias("s"),
                                            F.col("piece").alias("i"))).otherwise(
        F.col("_inherited"))
    return (pieces.groupBy("key", head.alias("_session"))
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("games").alias("games"), F.sum("wins").alias("wins"))
            .drop("_session"))
