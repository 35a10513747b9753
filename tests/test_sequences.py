"""Runs and sessions across partition borders, on made-up game sequences.

One invented player holds most rows, so range partitioning spreads it over many
partitions and every border-merging path is taken.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ladderlake.operators.sequences import runs, sessions

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture
def many_partitions(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", old)


def games(seed: int):
    rnd = random.Random(seed)
    rows, t = [], T0
    for i in range(3000):
        player = "hot" if rnd.random() < 0.8 else f"p{rnd.randrange(20)}"
        t += dt.timedelta(minutes=rnd.choice([1, 5, 20, 45, 90]))
        length = rnd.choice([0, 60, 600, 3600])
        winner = rnd.choice([True, True, False, False, None] if i % 7 else [True] * 5)
        rows.append((player, t, t + dt.timedelta(seconds=length), i, winner))
    return rows


def brute_runs(rows):
    out = {}
    for p in {r[0] for r in rows}:
        seq = [r[4] for r in sorted((r for r in rows if r[0] == p), key=lambda r: (r[1], r[3]))]
        found, cur, n = [], None, 0
        for w in seq:
            if w is None:
                if n:
                    found.append((cur, n))
                found.append((None, 1))
                cur, n = None, 0
            elif w == cur:
                n += 1
            else:
                if n:
                    found.append((cur, n))
                cur, n = w, 1
        if n:
            found.append((cur, n))
        out[p] = found
    return out


def brute_sessions(rows, gap):
    out = set()
    for p in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == p), key=lambda r: (r[1], r[3]))
        start = end = None
        n = w = 0
        for _, s, e, _, win in seq:
            if start is not None and s > end + gap:
                out.add((p, start, end, n, w))
                start = None
            if start is None:
                start, end, n, w = s, e, 0, 0
            end = max(end, e)
            n += 1
            w += 1 if win is True else 0
        out.add((p, start, end, n, w))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_match_a_sequential_scan(many_partitions, seed):
    rows = games(seed)
    df = many_partitions.createDataFrame(
        rows, "player string, start timestamp_ntz, end timestamp_ntz, gid long, winner boolean")
    got = runs(df, "player", ["start", "gid"], "winner").collect()
    want = brute_runs(rows)
    assert sorted((r.key, r.value, r.len) for r in got if r.value is not None) == sorted(
        (p, v, n) for p, found in want.items() for v, n in found if v is not None)
    last = {r.key: (r.value, r.len) for r in got if r.last}
    assert last == {p: found[-1] for p, found in want.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_match_a_sequential_scan(many_partitions, seed):
    rows = games(seed)
    df = many_partitions.createDataFrame(
        rows, "player string, start timestamp_ntz, end timestamp_ntz, gid long, winner boolean")
    got = sessions(df, "player", "start", "end", "gid", "winner", 30).collect()
    assert {(r.key, r.session_start, r.session_end, r.games, r.wins) for r in got} == \
        brute_sessions(rows, dt.timedelta(minutes=30))
