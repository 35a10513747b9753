"""Ratings and frequent players on small invented results, against independent computations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ladderlake.ratings.bradley_terry import NotConvergedError, centered, fit_log_strengths
from ladderlake.ratings.models import civ_strength_ratings, player_skill_ratings
from ladderlake.ratings.patches import log_strengths
from ladderlake.reports.approx import approx_top_active_players

RESULTS = "winner string, loser string, wins double"


def newton_fit(results, names):
    """The same optimum by Newton's method on the full likelihood."""
    at, theta = {n: i for i, n in enumerate(names)}, np.zeros(len(names))
    for _ in range(50):
        p = 1 / (1 + np.exp(-theta))
        slope, bend = 1 - 2 * p, np.diag(2 * p * (1 - p))  # one win and one loss against strength 1
        for a, b, n in results:
            i, j = at[a], at[b]
            q = 1 / (1 + math.exp(theta[i] - theta[j]))
            slope[i] += n * q
            slope[j] -= n * q
            for x, y, sign in ((i, i, 1), (j, j, 1), (i, j, -1), (j, i, -1)):
                bend[x, y] += sign * n * q * (1 - q)
        theta = theta + np.linalg.solve(bend, slope)
    return dict(zip(names, theta - theta.mean()))


def test_strengths_match_an_independent_fit(spark):
    rng = random.Random(7)
    names = [f"c{i}" for i in range(8)]
    results = [(a, b, float(rng.randrange(1, 30))) for a in names for b in names if a != b]
    results += [("idle", "c0", 0.0), ("c0", "idle", 0.0)]  # met, but nobody won
    want = newton_fit(results, [*names, "idle"])
    got = {r.entity: r.theta for r in centered(fit_log_strengths(spark.createDataFrame(results, RESULTS))).collect()}
    assert got == pytest.approx(want, abs=1e-5)


def test_an_unfinished_fit_raises(spark):
    results = spark.createDataFrame([("a", "b", 9.0), ("b", "c", 5.0), ("c", "a", 1.0)], RESULTS)
    with pytest.raises(NotConvergedError):
        fit_log_strengths(results, max_iter=1)


def test_one_sided_records_have_an_optimum(spark):
    results = [("c0", f"c{i}", 1000.0) for i in range(1, 12)] + [(f"c{i}", f"c{i % 11 + 1}", 50.0) for i in range(1, 12)]
    wins = np.zeros((12, 12))
    for a, b, n in results:
        wins[int(a[1:]), int(b[1:])] += n
    want = {f"c{i}": t for i, t in enumerate(log_strengths(wins)[0])}
    got = {r.entity: r.theta for r in centered(fit_log_strengths(spark.createDataFrame(results, RESULTS))).collect()}
    assert got == pytest.approx(want, abs=1e-5)


def test_strengths_stay_in_stored_tables(spark):
    """However many players there are, their strengths never pass through one process."""
    results = spark.createDataFrame([("a", "b", 3.0), ("b", "a", 1.0)], RESULTS)
    assert fit_log_strengths(results).inputFiles()


def test_games_are_paired_once(spark, tmp_path):
    """The result reads the stored pairings, not the fact table a second time."""
    rows = [(f"m{g}", t, f"p{(g + t) % 3}", "xyz"[(g + t) % 3], (g % 4 == 0) == (t == 0)) for g in range(12) for t in (0, 1)]
    fact_path = str(tmp_path / "fact")
    spark.createDataFrame(rows, "match_fk string, team int, player_fk string, civ_fk string, winner boolean").write.parquet(fact_path)
    fact = spark.read.parquet(fact_path)
    civs = spark.createDataFrame([(c, c.upper()) for c in "xyz"], "civ_pk string, civ_name string")
    for rated in (civ_strength_ratings(fact, civs), player_skill_ratings(fact)):
        assert not [f for f in rated.inputFiles() if fact_path in f]
        assert {(r[0].lower()[-1], r.games) for r in rated.collect()} in ({("x", 8), ("y", 8), ("z", 8)}, {("0", 8), ("1", 8), ("2", 8)})


def test_most_active_players_stay_within_the_error(spark):
    rng = random.Random(8)
    rows = [int(rng.paretovariate(0.7)) for _ in range(60_000)]
    counts = {p: 0 for p in rows}
    for p in rows:
        counts[p] += 1
    players = spark.createDataFrame([(p,) for p in [*rows, None]], "profile_id long").repartition(8)
    found = approx_top_active_players(players, 20).collect()
    least = sorted(counts.values())[-20]
    assert len(found) == 20
    assert [r.count_estimate for r in found] == sorted((r.count_estimate for r in found), reverse=True)
    for r in found:
        assert abs(r.count_estimate - counts[r.profile_id]) <= 0.001 * len(rows)
        assert counts[r.profile_id] >= least - 0.002 * len(rows)
    assert {p for p, n in counts.items() if n > least + 0.002 * len(rows)} <= {r.profile_id for r in found}
