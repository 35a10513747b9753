"""The ladder page contract, checked on made-up response bodies.

Every body below is invented for the test: names, ids and numbers are not real data.
Each case is also checked against a plain-Python reading of the same contract.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ladderlake.models import bronze
from ladderlake.sources import ladder

T0 = dt.datetime(2024, 4, 20, 3, 0, 0)
T1 = dt.datetime(2024, 4, 21, 3, 0, 0)


def member(pid=10, alias="Alpha", country="na", **extra):
    m = {"profile_id": pid, "name": "/steam/1", "alias": alias, "personal_statgroup_id": 1000 + pid,
         "xp": 5, "level": 2, "leaderboardregion_id": 0, "country": country}
    m.update(extra)
    return m


def stat(sg=1010, rank=1, rating=1500, **extra):
    s = {"statgroup_id": sg, "leaderboard_id": 3, "wins": 10, "losses": 5, "streak": 1,
         "disputes": 0, "drops": 0, "rank": rank, "ranktotal": 2, "ranklevel": 1,
         "rating": rating, "regionrank": 1, "regionranktotal": 2, "lastmatchdate": 1712000000,
         "highestrank": 1, "highestranklevel": 1, "highestrating": 1500}
    s.update(extra)
    return s


def page(members, stats, **top):
    doc = {"result": {"code": 0}, "statGroups": [
        {"id": 1000 + i, "name": "", "type": 1, "members": [m]} for i, m in enumerate(members)],
        "leaderboardStats": stats, "rankTotal": 2}
    doc.update(top)
    return json.dumps(doc)


CASES = {
    "clean": (page([member()], [stat()]), []),
    "integral float and digit string": (
        page([member(pid=10.0)], [stat(rank="1", wins=10.0)]), []),
    "member without alias": (
        page([{k: v for k, v in member().items() if k != "alias"}], [stat()]),
        [("statGroups[0].members[0].alias", "missing")]),
    "null country": (page([member(country=None)], [stat()]),
                     [("statGroups[0].members[0].country", "missing")]),
    "rank not a number": (page([member()], [stat(rank="n/a")]),
                          [("leaderboardStats[0].rank", "wrong_type")]),
    "fractional wins": (page([member()], [stat(wins=3.5)]),
                        [("leaderboardStats[0].wins", "wrong_type")]),
    "numeric alias": (page([member(alias=7)], [stat()]),
                      [("statGroups[0].members[0].alias", "wrong_type")]),
    "undeclared keys ignored": (page([member(extra_key=[1, 2])], [stat(note={"a": 1})]), []),
    "cut off": (page([member()], [stat()])[:40], [("", "unparseable")]),
    "not an object": ("[1, 2]", [("", "unparseable")]),
    "missing array": (json.dumps({"statGroups": []}), [("leaderboardStats", "missing")]),
    "array of wrong type": (json.dumps({"statGroups": {}, "leaderboardStats": []}),
                            [("statGroups", "wrong_type")]),
    "empty page": (json.dumps({"statGroups": [], "leaderboardStats": [], "rankTotal": 2}), []),
}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i + 1, i * 100 + 1, T0, body) for i, (body, _) in enumerate(CASES.values())]
    return spark.createDataFrame(rows, "page_no long, start long, fetched_at timestamp_ntz, body string")


def test_violation_paths(pages):
    found = {}
    for r in ladder.page_rejects(pages).collect():
        found.setdefault(r.page_no, []).append((r.path, r.problem))
    for i, (name, (_, expected)) in enumerate(CASES.items()):
        assert sorted(found.get(i + 1, [])) == sorted(expected), name


def test_verdicts(pages):
    verdicts = {r.page_no: r for r in ladder.validate_pages(pages).collect()}
    assert len(verdicts) == len(CASES)
    for i, (name, (_, expected)) in enumerate(CASES.items()):
        v = verdicts[i + 1]
        assert v.accepted == (not expected), name
        assert (v.reason is None) == (not expected), name


def test_newest_accepted_response_lands_and_dedups(spark):
    old = page([member(10), member(11, alias="Beta", country="zz")],
               [stat(1010, 1, 1500), stat(1011, 2, 1400)])
    newer = page([member(11, alias="Beta", country="zz")], [stat(1011, 2, 1390)])
    rejected_newest = page([member(11, alias=None)], [stat(1011, 2, 1)])
    rows = [(1, 1, T0, old), (1, 1, T0, old), (2, 101, T1, newer),
            (3, 201, T1, page([], [])), (2, 101, T1 + dt.timedelta(hours=1), rejected_newest)]
    pages = spark.createDataFrame(rows, "page_no long, start long, fetched_at timestamp_ntz, body string")
    lb = {r.statgroup_id: r for r in bronze.bronze_leaderboards(pages).collect()}
    assert set(lb) == {1010, 1011}
    assert lb[1011].rating == 1390 and lb[1011].ldts == T1
    assert lb[1010].rating == 1500
    sg = {r.profile_id: r for r in bronze.bronze_statgroups(pages).collect()}
    assert set(sg) == {10, 11}
    assert sg[11].ldts == T1 and sg[11].group_name == ""


def test_rank_total_and_offsets(spark):
    from ladderlake.plans.requests import ladder_offsets
    assert [r.start for r in ladder_offsets(spark, 250).collect()] == [1, 101, 201, 301]
    assert [r.start for r in ladder_offsets(spark, 200).collect()] == [1, 101, 201]
    assert [r.start for r in ladder_offsets(spark, 0).collect()] == [1]
    df = spark.createDataFrame([('{"rankTotal": 264.0}',), ('{"rankTotal": "x"}',), ("oops",)],
                               "body string")
    assert [r[0] for r in df.select(ladder.rank_total("body")).collect()] == [264, None, None]


def test_pages_are_checked_once_for_all_tables(spark):
    pages = spark.createDataFrame([(0, T0, 1, page([member()], [stat()]))],
                                  "page_no long, fetched_at timestamp_ntz, start long, body string")
    responses = ladder.LadderResponses(pages)
    assert [r.page_no for r in responses.landed.collect()] == [0]
    assert "Generate" not in responses.landed._jdf.queryExecution().optimizedPlan().toString()
