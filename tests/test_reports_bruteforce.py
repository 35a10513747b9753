"""Reports checked against plain pandas computations of the same definitions."""

from __future__ import annotations

import itertools
from collections import defaultdict

import pandas as pd
import pytest
from conftest import data_dir

from ladderlake.models.layers import Layers
from ladderlake.reports import activity, players, star


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def frames(layers):
    fact = layers.fact_player_matches.toPandas()
    dim_match = layers.dim_match.toPandas()
    dim_civ = layers.dim_civ.toPandas()
    return fact, dim_match, dim_civ


def _pairings(fact, dim_match, dim_civ, exclude_mirror):
    civ = dict(zip(dim_civ.civ_pk, dim_civ.civ_name))
    mirror = dict(zip(dim_match.match_pk, dim_match.mirror))
    games, wins = defaultdict(int), defaultdict(int)
    for m, rows in fact.groupby("match_fk"):
        if exclude_mirror and mirror.get(m) is True:
            continue
        recs = rows[["team", "civ_fk", "winner"]].to_records(index=False)
        for a, b in itertools.permutations(range(len(recs)), 2):
            if recs[a].team == recs[b].team:
                continue
            key = (civ[recs[a].civ_fk], civ[recs[b].civ_fk])
            games[key] += 1
            wins[key] += 1 if recs[a].winner is True or recs[a].winner == 1 else 0
    return games, wins


def test_civ_matchup_matrix(layers, frames):
    games, wins = _pairings(*frames, exclude_mirror=False)
    got = star.civ_matchup_matrix(layers.fact_player_matches, layers.dim_civ).collect()
    assert {(r.civ, r.opponent_civ): (r.games, r.wins) for r in got} == {
        k: (games[k], wins[k]) for k in games}
    assert all(r.games == next(x.games for x in got if (x.civ, x.opponent_civ) ==
                                (r.opponent_civ, r.civ)) for r in got)


def test_counter_picks(layers, frames):
    games, wins = _pairings(*frames, exclude_mirror=True)
    rows = [(opp, c, g, wins[(c, opp)], wins[(c, opp)] / g) for (c, opp), g in games.items()]
    want = {}
    for opp, grp in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        ranked = sorted(grp, key=lambda r: (-r[4], -r[2], r[1]))[:3]
        for pos, r in enumerate(ranked, 1):
            want[(opp, pos)] = (r[1], r[2], r[3])
    got = star.counter_picks(layers.fact_player_matches, layers.dim_match, layers.dim_civ).collect()
    assert {(r.opponent_civ, r.position): (r.civ, r.games, r.wins) for r in got} == want


def test_player_win_streaks(layers, frames):
    fact, dim_match, _ = frames
    ts = dict(zip(dim_match.match_pk, dim_match.game_started_timestamp))
    fact = fact.assign(ts=fact.match_fk.map(ts)).sort_values(["player_fk", "ts", "match_fk"])
    want = {}
    for p, rows in fact.groupby("player_fk", sort=False):
        best = {True: 0, False: 0}
        cur_val, cur_len = None, 0
        for w in rows.winner:
            w = None if pd.isna(w) else bool(w)
            if w is None:
                cur_val, cur_len = None, 0
                continue
            cur_len = cur_len + 1 if w == cur_val else 1
            cur_val = w
            best[w] = max(best[w], cur_len)
        current = 0 if cur_val is None else (cur_len if cur_val else -cur_len)
        want[p] = (len(rows), best[True], best[False], current)
    got = players.player_win_streaks(layers.fact_player_matches, layers.dim_match).collect()
    assert {r.player_fk: (r.games, r.longest_win_streak, r.longest_loss_streak, r.current_streak)
            for r in got} == want


def test_player_sessions(layers):
    games = activity.latest_match_per_game(layers.bronze_matches).toPandas()
    games = games[games.started_timestamp.notna()]
    app = layers.bronze_players.where("profile_id IS NOT NULL").select(
        "game_id", "profile_id", "winner").toPandas().merge(
        games[["game_id", "started_timestamp", "irl_duration"]], on="game_id")
    secs = (app.irl_duration // 1_000_000_000)
    app["end"] = app.started_timestamp + pd.to_timedelta(secs.fillna(0), unit="s")
    app = app.sort_values(["profile_id", "started_timestamp", "game_id"])
    gap = pd.Timedelta(minutes=30)
    want = set()
    for p, rows in app.groupby("profile_id", sort=False):
        start = end = None
        n = w = 0
        for r in rows.itertuples():
            if start is not None and r.started_timestamp > end + gap:
                want.add((p, start, end, n, w))
                start = None
            if start is None:
                start, end, n, w = r.started_timestamp, r.end, 0, 0
            end = max(end, r.end)
            n += 1
            w += 1 if r.winner is True else 0
        want.add((p, start, end, n, w))
    got = activity.player_sessions(layers.bronze_matches, layers.bronze_players).toPandas()
    got_set = {(r.profile_id, r.session_start, r.session_end, r.games, r.wins)
               for r in got.itertuples()}
    assert got_set == want


def test_player_head_to_head(layers):
    silver = layers.silver_player_matches.toPandas()
    dm = layers.dim_match.toPandas()
    silver = silver[silver.game_id.isin(set(dm.game_id))]
    ts = dict(zip(dm.game_id, dm.game_started_timestamp))
    acc = defaultdict(lambda: [0, 0, 0, None])
    for g, rows in silver.groupby("game_id"):
        recs = rows[["team", "profile_id", "winner"]].to_records(index=False)
        for a, b in itertools.combinations(range(len(recs)), 2):
            ra, rb = recs[a], recs[b]
            if ra.team == rb.team or ra.profile_id == rb.profile_id:
                continue
            if ra.profile_id > rb.profile_id:
                ra, rb = rb, ra
            k = (int(ra.profile_id), int(rb.profile_id))
            acc[k][0] += 1
            acc[k][1] += 1 if ra.winner is True or ra.winner == 1 else 0
            acc[k][2] += 1 if rb.winner is True or rb.winner == 1 else 0
            acc[k][3] = ts[g] if acc[k][3] is None else max(acc[k][3], ts[g])
    want = {k: tuple(v) for k, v in acc.items() if v[0] >= 3}
    got = players.player_head_to_head(layers.silver_player_matches, layers.dim_match).collect()
    assert {(r.player_a, r.player_b): (r.games, r.wins_a, r.wins_b, pd.Timestamp(r.last_met))
            for r in got} == {k: (v[0], v[1], v[2], pd.Timestamp(v[3])) for k, v in want.items()}


def test_upset_rate(layers):
    dm = layers.dim_match.toPandas()
    silver = layers.silver_player_matches.toPandas()
    dm = dm[dm.team_0_elo.notna() & dm.team_1_elo.notna() & (dm.team_0_elo != dm.team_1_elo)]
    out = defaultdict(lambda: [0, 0, 0.0])
    def side(s):
        values = [v if v is None or not pd.isna(v) else None for v in s]
        if all(v is True or v == 1 for v in values if v is not None) and None not in values:
            return "w"
        if all(v is False or v == 0 for v in values if v is not None) and None not in values:
            return "l"
        return "x"

    teams = silver.groupby(["game_id", "team"]).winner.agg(side)
    for r in dm.itertuples():
        if r.game_id not in teams.index.get_level_values(0):
            continue
        t = teams.loc[r.game_id]
        if len(t) != 2 or sorted(t.values) != ["l", "w"] or set(t.index) != {"0", "1"}:
            continue
        winner = t[t == "w"].index[0]
        gap = abs(r.team_0_elo - r.team_1_elo)
        low = gap // 50 * 50
        upset = (winner == "0" and r.team_0_elo < r.team_1_elo) or (
            winner == "1" and r.team_1_elo < r.team_0_elo)
        out[low][0] += 1
        out[low][1] += int(upset)
        out[low][2] += 1 / (1 + 10 ** (gap / 400))
    got = players.upset_rate_by_rating_gap(layers.dim_match, layers.silver_player_matches).collect()
    assert {r.gap_low: (r.matches, r.upsets) for r in got} == {k: (v[0], v[1]) for k, v in out.items()}
    for r in got:
        assert abs(r.expected_rate - out[r.gap_low][2] / out[r.gap_low][0]) < 1e-9


def test_ladder_activity_gap(layers):
    history = star.player_match_history(layers.fact_player_matches, layers.dim_match,
                                        layers.dim_player).toPandas()
    ladder = layers.dim_player.toPandas()
    ladder = ladder[ladder.last_match_date.notna()]
    last = dict(zip(history.profile_id, history.last_game))
    want = set()
    for r in ladder.itertuples():
        lg = last.get(r.profile_id)
        if lg is None or pd.isna(lg):
            want.add((r.profile_id, None))
            continue
        gap = (r.last_match_date.date() - lg.date()).days
        if gap >= 7:
            want.add((r.profile_id, gap))
    got = star.ladder_activity_gap(layers.dim_player, star.player_match_history(
        layers.fact_player_matches, layers.dim_match, layers.dim_player)).collect()
    assert {(r.profile_id, r.gap_days) for r in got} == want
