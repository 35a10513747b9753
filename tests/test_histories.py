"""Histories, the live ladder and ratings over time, on small made-up rows, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from test_ladder import T0, member, page, stat

from ladderlake.models import history
from ladderlake.ratings import glicko, patches
from ladderlake.ratings.bradley_terry import centered, fit_log_strengths
from ladderlake.reports.activity import team_civ_pairs
from ladderlake.sources.ladder import LadderResponses
from ladderlake.sources.tables import INPUT_SCHEMAS
from ladderlake.streaming import ladder as live
from ladderlake.streaming import results

PAGES = "page_no long, start long, fetched_at timestamp_ntz, body string"
DAYS = [T0 + dt.timedelta(days=d) for d in range(6)]


def responses():
    """Invented page responses: player 10 changes and changes back, 11 changes name, one page is broken."""
    two = lambda alias, rank, rating: page([member(10), member(11, alias, "NO")], [
        stat(1010, rank, rating), stat(1011, 3 - rank, 1400)])
    return [(1, 1, DAYS[0], two("Beta", 1, 1500)), (1, 1, DAYS[1], two("Beta", 1, 1500)),
            (1, 1, DAYS[2], two("Beta", 2, 1390)), (1, 1, DAYS[3], two("Gamma", 1, 1500)),
            (1, 1, DAYS[4], page([member(10, alias=None)], [stat(1010, 9, 9)])),
            (2, 101, DAYS[3], page([member(10), member(55, profile_id=None)], [stat(1010, 1, 1499), stat(1055, 7, 900)])),
            (3, 201, DAYS[0], page([], []))]


def test_versions_of_players(spark):
    codes = spark.createDataFrame([("Norway", "NO"), ("Namibia", "na")], "country string, country_code string")
    rows = history.player_history(LadderResponses(spark.createDataFrame(responses(), PAGES)), codes).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.profile_id, r.valid_from)):
        found[r.profile_id].append((r.current_rank, r.current_rating, r.gaming_name, r.country_name, r.valid_from, r.valid_to))
        assert r.is_current == (r.valid_to is None)
    assert found == {
        # seen twice on day 3: the greater rating counts; the values of day 0 return and start a new version
        10: [(1, 1500, "Alpha", "Namibia", DAYS[0], DAYS[2]), (2, 1390, "Alpha", "Namibia", DAYS[2], DAYS[3]),
             (1, 1500, "Alpha", "Namibia", DAYS[3], None)],
        11: [(2, 1400, "Beta", "Norway", DAYS[0], DAYS[2]), (1, 1400, "Beta", "Norway", DAYS[2], DAYS[3]),
             (2, 1400, "Gamma", "Norway", DAYS[3], None)]}


@pytest.mark.parametrize("files_at_once", [None, 2])
def test_live_standings_ignore_order_restarts_and_rejects(spark, tmp_path, files_at_once):
    pages = responses()
    random.Random(files_at_once or 0).shuffle(pages)
    landing, published, checkpoint = (str(tmp_path / n) for n in ("landing", "published", "checkpoint"))
    for part in (pages[:4], pages[4:] + pages[:1]):  # the second run starts anew; one response arrives twice
        spark.createDataFrame(part, PAGES).repartition(3).write.mode("append").parquet(landing)
        live.stream_standings(spark, landing, published, checkpoint, files_at_once)
    rows = {r.statgroup_id: (r.current_rank, r.current_rating, r.fetched_at)
            for r in live.current_standings(spark, published).collect()}
    # on day 3 group 1010 stands on pages 1 and 2: the greater page number counts
    assert rows == {1010: (1, 1499, DAYS[3]), 1011: (2, 1400, DAYS[3]), 1055: (7, 900, DAYS[3])}
    assert {(r.page_no, r.fetched_at) for r in live.rejected_responses(spark, published).collect()} == {(1, DAYS[4])}


WEEKS = [dt.date(2024, 1, 7) + dt.timedelta(weeks=w) for w in range(5)]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [0, 2, 1, 4, 3], [4, 3, 2, 1, 0]])
def test_a_backfilled_history_does_not_depend_on_the_landing_order(spark, tmp_path, order):
    rng = random.Random(6)
    rows = [(rng.randrange(25), f"{w} {i}", WEEKS[w]) for w in range(5) for i in range(12)]
    landed = [(WEEKS[w], T0 + dt.timedelta(days=at, hours=h)) for at, w in enumerate(order) for h in (0, 5)]
    table = spark.createDataFrame(rows, "k long, v string, file_date date")
    dumps = spark.createDataFrame(landed, "file_date date, ldts timestamp_ntz")
    path = str(tmp_path / "history")
    report = {r.file_date: r for r in history.backfill(spark, table, dumps, "k", path).collect()}

    skipped = {w for at, w in enumerate(order) if any(x > w for x in order[:at])}
    def newest(weeks):
        last = {}
        for k, v, week in sorted(r for r in rows if WEEKS.index(r[2]) in weeks):
            last[k] = max(last.get(k, (week, v)), (week, v))
        return last
    per_week = lambda weeks, w: sum(week == WEEKS[w] for week, _ in newest(weeks).values())
    assert {w: (r.landed_at, r.skipped, r.rows_before, r.rows_after) for w, r in
            ((WEEKS.index(d), r) for d, r in report.items())} == {
        w: (T0 + dt.timedelta(days=order.index(w), hours=5), w in skipped,
            per_week(set(range(5)) - skipped, w), per_week(set(range(5)), w)) for w in range(5)}
    stored = lambda: {r.k: (r.file_date, r.v) for r in spark.read.parquet(path).collect()}
    assert stored() == newest(set(range(5)))
    history.add_weeks(spark, table.where("file_date = '2024-01-14'"), path, "k", str(tmp_path / "staging"))
    assert stored() == newest(set(range(5)))


def plain_glicko(games):
    """Ratings after each week from (week, winner, loser) games, one player after the other."""
    q, state, out = math.log(10) / 400, {}, {}
    g = lambda d: 1 / math.sqrt(1 + 3 * q * q * d * d / math.pi ** 2)
    for week in range(max(w for w, _, _ in games) + 1):
        state = {p: (r, min(350.0, math.sqrt(d * d + 35 ** 2))) for p, (r, d) in state.items()}
        sides = defaultdict(list)
        for w, a, b in games:
            if w == week:
                sides[a].append((b, 1))
                sides[b].append((a, 0))
        new = {}
        for p, own in sides.items():
            r, d = state.get(p, (1500.0, 350.0))
            known = surprise = 0.0
            for other, score in own:
                their_r, their_d = state.get(other, (1500.0, 350.0))
                e = 1 / (1 + 10 ** (-g(their_d) * (r - their_r) / 400))
                known += q * q * g(their_d) ** 2 * e * (1 - e)
                surprise += g(their_d) * (score - e)
            precision = 1 / d ** 2 + known
            new[p] = (r + q / precision * surprise, 1 / math.sqrt(precision))
            out[p, week] = (len(own), sum(s for _, s in own), *new[p])
        state |= new
    return out


def test_weekly_ratings_equal_plain_ones(spark):
    rng = random.Random(9)
    games = [(w, *rng.sample(range(9 if w != 2 else 3), 2)) for w in (0, 1, 2, 4) for _ in range(8)]  # week 3 is idle
    matches = [(i, WEEKS[w] + dt.timedelta(days=i % 7)) for i, (w, _, _) in enumerate(games)]
    players = [row for i, (_, a, b) in enumerate(games) for row in ((i, a, "0", True), (i, b, "1", False))]
    matches += [(100, WEEKS[0]), (101, WEEKS[0]), (102, WEEKS[0]), (103, None)]
    players += [(100, 1, "0", True), (100, 2, "1", True), (101, 1, "0", True), (101, 2, None, False),  # not decided
                (102, 1, "0", True), (102, 1, "1", False), (103, 1, "0", True), (103, 2, "1", False), players[0]]
    found = glicko.weekly_ratings(
        spark.createDataFrame(matches, "game_id long, game_date date"),
        spark.createDataFrame(players, "game_id long, profile_id long, team string, winner boolean")).collect()
    expected = plain_glicko(games)
    assert {(r.profile_id, WEEKS.index(r.week_start)) for r in found} == set(expected)
    for r in found:
        assert tuple(r)[2:] == pytest.approx(expected[r.profile_id, WEEKS.index(r.week_start)], rel=1e-9)


def test_patch_strengths_agree_with_another_fit(spark):
    wins = np.array([[0, 7, 3, 0], [2, 0, 5, 9], [4, 4, 0, 1], [0, 0, 0, 0]], float)
    theta, error = patches.log_strengths(wins)
    results = [(str(i), str(j), float(wins[i, j])) for i in range(4) for j in range(4) if i != j]
    other = centered(fit_log_strengths(spark.createDataFrame(results, "winner string, loser string, wins double")))
    assert theta == pytest.approx([r.theta for r in other.orderBy("entity").collect()], abs=1e-5)

    def loss(t):  # the negative log likelihood, with one win and one loss against a strength of 1
        pairs = sum(wins[i, j] * math.log1p(math.exp(t[j] - t[i])) for i in range(4) for j in range(4))
        return pairs + sum(math.log1p(math.exp(-x)) + math.log1p(math.exp(x)) for x in t)

    start = minimum(loss)
    step, bend = 1e-3, np.zeros((4, 4))
    for i in range(4):
        for j in range(4):
            a, b = np.eye(4)[i] * step, np.eye(4)[j] * step
            bend[i, j] = (loss(start + a + b) - loss(start + a - b) - loss(start - a + b) + loss(start - a - b)) / (4 * step ** 2)
    draws = np.linalg.inv(bend)
    centre = np.eye(4) - 0.25
    assert error == pytest.approx(np.sqrt(np.diag(centre @ draws @ centre)), rel=1e-3)


def minimum(loss):
    """A slow, plain descent by single coordinates."""
    at, step = np.zeros(4), 0.5
    while step > 1e-7:
        moved = False
        for i in range(4):
            for sign in (-1, 1):
                to = at.copy()
                to[i] += sign * step
                if loss(to) < loss(at):
                    at, moved = to, True
        step = step if moved else step / 2
    return at


def test_pairs_of_civs_on_one_team(spark):
    rng = random.Random(12)
    boards = {g: rng.choice(["team", "wars", "random_map", None]) for g in range(40)}
    players = []
    for g in range(40):
        won = rng.random() < 0.5
        for p in range(8):
            row = (g, p, str(p // 4), rng.choice(["ash", "Elm", "oak", None]), (p < 4) == won)
            players += [row] * rng.choice([1, 1, 1, 2])  # some rows are sent twice
    players += [(0, None, "0", "ash", True), (1, 3, None, "oak", True)]
    matches = [(g, b, T0, "f", None) for g, b in boards.items()]
    found = team_civ_pairs(
        spark.createDataFrame(matches, "game_id long, leaderboard string, ldts timestamp_ntz, rsrc string, file_date date"),
        spark.createDataFrame(players, "game_id long, profile_id long, team string, civ string, winner boolean")).collect()

    rows = [(boards[g], g, *r) for g, *r in players if r[0] is not None and boards[g] not in (None, "random_map")]
    alone, together = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for board, _, _, _, civ, won in rows:
        alone[board, civ][0] += 1
        alone[board, civ][1] += won
    full = [r for r in rows if r[3] is not None and r[4] is not None]
    for i, a in enumerate(full):
        for b in full[:i]:
            if a[:2] == b[:2] and a[3] == b[3] and a[2] != b[2]:
                pair = together[a[0], *sorted([a[4], b[4]])]
                pair[0] += 1
                pair[1] += a[5] and b[5]
    rate = lambda board, civ: alone[board, civ][1] / alone[board, civ][0]
    expected = {k: (n, w, w / n, w / n - (rate(k[0], k[1]) + rate(k[0], k[2])) / 2) for k, (n, w) in together.items()}
    assert {tuple(r)[:3] for r in found} == set(expected)
    for r in found:
        assert tuple(r)[3:] == pytest.approx(expected[tuple(r)[:3]])


@pytest.mark.parametrize("week", range(5))
def test_a_withdrawn_week_leaves_no_trace(spark, tmp_path, week):
    rng = random.Random(week)
    rows = [(rng.randrange(20), f"{w} {i}", WEEKS[w]) for w in range(5) for i in range(8)]
    table = spark.createDataFrame(rows, "k long, v string, file_date date")
    path, staging = str(tmp_path / "history"), str(tmp_path / "staging")
    latest = lambda df: history.latest_by_key(df, ["k"], ["file_date"])
    history.replace_table(latest(table), path, "file_date")
    without = sorted(latest(table.where(table.file_date != WEEKS[week])).collect())
    for _ in range(2):
        history.withdraw_week(spark, table, path, "k", WEEKS[week], staging)
        assert sorted(spark.read.parquet(path).select("k", "v", "file_date").collect()) == without


def test_withdrawing_a_week_shuffles_no_rows_of_other_keys(spark, tmp_path, monkeypatch):
    rng = random.Random(9)
    name = lambda: f"{rng.getrandbits(128):032x}"  # made-up keys
    again = name()
    rows = [(name(), WEEKS[w]) for w in range(2) for _ in range(3000)] + [(again, WEEKS[0]), (again, WEEKS[1])]
    table = spark.createDataFrame(rows, "k string, file_date date")
    path, plans = str(tmp_path / "history"), []
    history.replace_table(history.latest_by_key(table, ["k"], ["file_date"]), path, "file_date")

    def upsert(spark, batch, *_):
        assert [tuple(r) for r in batch.collect()] == [(again, WEEKS[0])]
        plans.append(batch._jdf.queryExecution().sparkPlan().toString())

    monkeypatch.setattr(history, "merge_upsert", upsert)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # less than a week's keys
    try:
        history.withdraw_week(spark, table, path, "k", WEEKS[1], str(tmp_path / "staging"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


@pytest.mark.parametrize("most", [100, 0])
def test_only_rows_of_resent_keys_are_shuffled_for_a_history(spark, tmp_path, most):
    """Keys sent once, twice, twice in one week and without a value; ``most`` is over or under their number."""
    sent = [(1, "a", 0), (2, "b", 1), (3, "c", 0), (3, "d", 2), (4, "e", 1), (4, "e", 1), (None, "f", 0), (None, "g", 1)]
    table = spark.createDataFrame([(k, v, WEEKS[w]) for k, v, w in sent], "k long, v string, file_date date")
    single, resent = history.split_resent(table, "k", most)
    assert {r.k for r in resent.collect()} == ({3, 4, None} if most else {1, 2, 3, 4, None})
    assert "Exchange hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()
    latest = lambda df: history.latest_by_key(df, ["k"], ["file_date"])
    found = lambda df: sorted(map(str, df.select("k", "v", "file_date").collect()))
    newest = single.unionByName(latest(resent))
    assert found(newest) == found(latest(table))
    path = str(tmp_path / "history")
    history.replace_table(newest, path, "file_date")
    history.withdraw_week(spark, resent, path, "k", WEEKS[2], str(tmp_path / "staging"))
    assert found(spark.read.parquet(path)) == found(latest(table.where(table.file_date != WEEKS[2])))


@pytest.mark.parametrize("files_at_once", [None, 1])
def test_streamed_results_follow_corrections(spark, tmp_path, files_at_once):
    """Files of invented games: the second run corrects game 1, decides game 2 and puts game 3 in doubt."""
    match = lambda g, board, map_, day: {"game_id": g, "leaderboard": board, "map": map_, "ldts": DAYS[day], "rsrc": "r",
                                         "started_timestamp": T0, "patch": 7}
    player = lambda g, p, team, won, civ="ash": {"game_id": g, "profile_id": p, "team": team, "winner": won, "civ": civ}
    pair = lambda g: [player(g, 10.0, 0, True), player(g, 11.0, 1, False, None)]
    runs = [([match(1, "random_map", "old", 0), match(3, "random_map", "arid", 0), match(4, "team", "arid", 0)],
             [*pair(1), *pair(1), player(2, 10.0, 0, True), *pair(3), *pair(4), *pair(5)]),
            ([match(1, "random_map", "new", 2), match(1, "team", "newest", 3), match(2, "random_map", None, 1)],
             [player(2, 12.0, 1, False), player(3, 13.0, 1, False), *pair(1)])]
    landing, published, checkpoint = (str(tmp_path / n) for n in ("landing", "published", "checkpoint"))
    found = []
    for files in runs:
        for dataset, table, rows in zip(("matches", "players"), ("match_dumps", "player_dumps"), files):
            names = spark.createDataFrame([], INPUT_SCHEMAS[table]).columns
            spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], INPUT_SCHEMAS[table]).repartition(2).write.mode(
                "append").parquet(f"{landing}/{dataset}")
        results.stream_results(spark, landing, published, checkpoint, files_at_once)
        found.append({r.game_id: (r.map, r.winner_id, r.winner_civ, r.loser_id, r.loser_civ)
                      for r in results.current_results(spark, published).collect()})
    assert found == [{1: ("old", 10, "ash", 11, None), 3: ("arid", 10, "ash", 11, None)},
                     {1: ("new", 10, "ash", 11, None), 2: (None, 10, "ash", 12, "ash")}]
