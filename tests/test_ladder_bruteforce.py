"""The ladder models on the test tables, against a plain-Python reading of the contract."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from conftest import data_dir

from ladderlake.models import bronze
from ladderlake.models.layers import Layers
from ladderlake.sources.ladder import GROUP_FIELDS, MEMBER_FIELDS, STAT_FIELDS

DIGITS = re.compile(r"^-?[0-9]+$")
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def as_int(v):
    """The bigint a JSON value stands for, or None when it is not a whole number."""
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if INT64[0] <= v <= INT64[1] else None
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and v.is_integer() and INT64[0] <= v <= INT64[1] else None
    if isinstance(v, str) and DIGITS.match(v):
        n = int(v)
        return n if INT64[0] <= n <= INT64[1] else None
    return None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def kind_ok(kind, v):
    return {"int": lambda: as_int(v) is not None, "str": lambda: isinstance(v, str),
            "num": lambda: is_number(v), "arr": lambda: isinstance(v, list)}[kind]()


def element_ok(obj, fields):
    if not isinstance(obj, dict):
        obj = {}
    for name, kind, required in fields:
        v = obj.get(name)
        if v is None:
            if required:
                return False
        elif not kind_ok(kind, v):
            return False
    return True


def accepted(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    groups, stats = doc.get("statGroups"), doc.get("leaderboardStats")
    if not isinstance(groups, list) or not isinstance(stats, list):
        return None
    for g in groups:
        if not element_ok(g, GROUP_FIELDS):
            return None
        for m in g["members"]:
            if not element_ok(m, MEMBER_FIELDS):
                return None
    for s in stats:
        if not element_ok(s, STAT_FIELDS):
            return None
    return doc


def half_up(x):
    return int(math.floor(x + 0.5)) if x >= 0 else -int(math.floor(-x + 0.5))


def newest(rows, key, order):
    best = {}
    for r in rows:
        k = r[key]
        rank = tuple((r[c] is not None, r[c]) for c in order)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def expected(root):
    pages = pq.read_table(os.path.join(root, "ladder_pages.parquet")).to_pylist()
    docs = {}
    for p in pages:
        doc = accepted(p["body"])
        if doc is not None and (p["page_no"] not in docs or p["fetched_at"] > docs[p["page_no"]][0]):
            docs[p["page_no"]] = (p["fetched_at"], doc)
    stat_names = sorted(n for n, _, _ in STAT_FIELDS)
    stats, members = [], []
    for page_no, (ldts, doc) in docs.items():
        for s in doc["leaderboardStats"]:
            row = {n: (as_int(s.get(n)) if s.get(n) is not None else None) for n in stat_names}
            row.update(ldts=ldts, page_no=page_no)
            stats.append(row)
        for g in doc["statGroups"]:
            for m in g["members"]:
                pid = m.get("profile_id")
                members.append({
                    "id": as_int(g["id"]), "group_name": g.get("name"),
                    "type": as_int(g["type"]) if g.get("type") is not None else None,
                    "profile_id": half_up(pid) if pid is not None and math.isfinite(pid) else None,
                    "name": m.get("name"), "alias": m["alias"],
                    **{n: (as_int(m[n]) if m.get(n) is not None else None)
                       for n in ("personal_statgroup_id", "xp", "level", "leaderboardregion_id")},
                    "country": m["country"], "ldts": ldts, "page_no": page_no})
    lb = newest(stats, "statgroup_id", ["ldts", "page_no"] + [n for n in stat_names
                                                              if n != "statgroup_id"])
    sg = newest(members, "profile_id", ["ldts", "page_no", "id", "group_name", "type", "name",
                                        "alias", "personal_statgroup_id", "xp", "level",
                                        "leaderboardregion_id", "country"])
    codes = {}
    for r in pq.read_table(os.path.join(root, "country_codes.parquet")).to_pylist():
        codes[r["country_code"]] = min(codes.get(r["country_code"], r["country"]), r["country"])
    stats_rows = set()
    by_group = {}
    for m in sg.values():
        by_group.setdefault(m["personal_statgroup_id"], []).append(m)
    for s in lb.values():
        for m in by_group.get(s["statgroup_id"], []):
            stats_rows.add((m["profile_id"], m["alias"], m["country"],
                            codes.get(m["country"], "Unknown"), s["statgroup_id"], s["wins"],
                            s["losses"], s["rank"], s["rating"],
                            dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s["lastmatchdate"]),
                            s["ldts"]))
    return lb, sg, stats_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ladder_models_match_python(spark, scale):
    root = data_dir(scale)
    lb, sg, stats_rows = expected(root)
    layers = Layers(spark, root)
    got_lb = {r.statgroup_id: r for r in layers.bronze_leaderboards.collect()}
    assert set(got_lb) == set(lb)
    for k, r in got_lb.items():
        for n in bronze.LEADERBOARD_COLUMNS:
            assert r[n] == lb[k][n], (k, n)
        assert r.ldts == lb[k]["ldts"]
    got_sg = {r.profile_id: r for r in layers.bronze_statgroups.collect()}
    assert set(got_sg) == set(sg)
    for k, r in got_sg.items():
        for n in bronze.STATGROUP_COLUMNS:
            assert r[n] == sg[k][n], (k, n)
    got = {(r.profile_id, r.gaming_name, r.country_code, r.country_name, r.statgroup_id, r.wins,
            r.losses, r.current_rank, r.current_rating, r.last_match_date, r.ldts)
           for r in layers.silver_player_stats.collect()}
    assert got == stats_rows
