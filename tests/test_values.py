"""Data checks, star tables and reports on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from test_ladder import T0, T1, page, stat

from ladderlake.models import gold
from ladderlake.quality import report as Q
from ladderlake.reports import players, star

AS_OF = dt.date(2024, 4, 22)
md5 = lambda text: hashlib.md5(text.encode()).hexdigest()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(type(v)), v or 0) if
                                                                      not isinstance(v, str) else (False, "", v) for v in r))


def test_key_checks(spark):
    keys = [(1,), (1,), (2,), (None,), (None,), (3,), (3,), (3,)]
    tables = {t: spark.createDataFrame(keys if t == "dim_match" else [(1,)], f"{c} long") for t, c in Q.KEY_COLUMNS}
    assert rows(Q.unique_key_failures(tables)) == [("dim_match", "match_pk", "1", 2), ("dim_match", "match_pk", "3", 3)]
    found = {r[0]: r[2:] for r in rows(Q.not_null_key_results(tables))}
    assert found == {t: (2, "fail") if t == "dim_match" else (0, "pass") for t, _ in Q.KEY_COLUMNS}


@pytest.mark.parametrize("beyond, status", [(10, "pass"), (11, "fail")])
def test_durations_fail_beyond_the_error_limit(spark, beyond, status):
    """Both bounds are violations, values just inside them and NULL are not."""
    secs = [(0 if i % 2 else 10000, 1) for i in range(beyond)] + [(1, 9999), (9999, None), (None, -1)]
    matches = spark.createDataFrame(secs, "game_duration_secs long, actual_duration_secs long")
    assert rows(Q.duration_threshold_results({"silver_matches": matches})) == [
        ("actual_duration_secs", 0, 10000, 10, 1, "pass"), ("game_duration_secs", 0, 10000, 10, beyond, status)]


def test_dates_lie_between_their_bounds(spark):
    first, last = dt.datetime(2022, 1, 1), dt.datetime(2024, 4, 23)  # midnight of the bounds themselves
    inside = [first + dt.timedelta(seconds=1), last - dt.timedelta(seconds=1)]
    matches = spark.createDataFrame([(first, first.date()), (last, AS_OF), (inside[0], None), (inside[1], AS_OF)],
                                    "game_started_timestamp timestamp_ntz, game_date date")
    stats = spark.createDataFrame([(last,), (inside[1],)], "last_match_date timestamp_ntz")
    found = {r[1]: r[4:] for r in rows(Q.date_threshold_results({"silver_matches": matches, "silver_player_stats": stats}, AS_OF))}
    assert found == {"game_started_timestamp": (2, "fail"), "game_date": (1, "pass"), "last_match_date": (1, "pass")}


def test_freshness_turns_at_midnight(spark):
    limit = dt.datetime(2024, 4, 15)
    newest = dict(zip(Q.FRESHNESS_TABLES, [[limit], [limit - dt.timedelta(microseconds=1)], [], [None, limit]] + [[limit]] * 2))
    tables = {t: spark.createDataFrame([(v,) for v in values], "ldts timestamp_ntz") for t, values in newest.items()}
    found = {r[0]: r[3] for r in rows(Q.freshness_results(tables, AS_OF))}
    assert found == dict(zip(Q.FRESHNESS_TABLES, ["pass", "warn", "warn", "pass", "pass", "pass"]))


def test_the_report_adds_up_its_checks(spark):
    stats = spark.createDataFrame([(1, 5, "a", None, "Unknown", None, None), (2, 6, "b", "NA", "Unknown", T0, None),
                                   (3, 7, "c", "na", "Namibia", T0, AS_OF)],
                                  "profile_id long, statgroup_id long, gaming_name string, country_code string, "
                                  "country_name string, ldts timestamp_ntz, last_match_date date")
    players_dim = spark.createDataFrame([("x",), ("x",), ("y",), ("y",), (None,)], "player_pk string")
    assert rows(Q.unmapped_countries(stats)) == [(1, 5, "a", None), (2, 6, "b", "NA")]
    assert rows(Q.checks_report({"silver_player_stats": stats, "dim_player": players_dim}, AS_OF)) == [
        ("dim_player", "player_pk", "not_null", 1, "fail"), ("dim_player", "player_pk", "unique", 2, "fail"),
        ("silver_player_stats", "country_name", "country_mapped", 2, "fail"),
        ("silver_player_stats", "last_match_date", "within_threshold", 0, "pass"),
        ("silver_player_stats", "ldts", "freshness", 0, "pass")]


def test_dim_player_keeps_the_newest_standing(spark):
    names = [c for c in gold.DIM_PLAYER_COLUMNS[1:] if c != "load_date"]
    stats = spark.createDataFrame(
        [(10, "old", "na", "Namibia", 1, 5, 5, 3, 1500, T0, "L", T0, "r9"), (10, "new", "na", "Namibia", 1, 6, 5, 2, 1510, T1, "L", T1, "r1"),
         (10, "tie", "na", "Namibia", 1, 6, 5, 2, 1510, T1, "L", T1, "r2"), (11, "one", None, "Unknown", 2, None, None, None, None, None, "L", T0, "r1")],
        "profile_id long, gaming_name string, country_code string, country_name string, statgroup_id long, wins long, losses long, "
        "current_rank long, current_rating long, last_match_date timestamp_ntz, source string, ldts timestamp_ntz, rsrc string")
    found = {r.profile_id: r for r in gold.dim_player(stats.select(*names, "ldts", "rsrc"), AS_OF).collect()}
    assert {p: (r.player_pk, r.gaming_name, r.load_date) for p, r in found.items()} == {
        10: (md5("10~L"), "tie", AS_OF), 11: (md5("11~L"), "one", AS_OF)}


@pytest.fixture(scope="module")
def made(spark):
    """Three ranked games of invented players on two maps and two patches, the last of them on a mirror."""
    day = dt.date(2024, 1, 6)  # a Saturday; the next games fall into the week that starts the day after
    matches = spark.createDataFrame(
        [("m1", 1, "arid", 999.99, "9", False, day, 1200), ("m2", 2, "arid", 1000.0, "10", False, day + dt.timedelta(1), 600),
         ("m3", 3, None, None, "10", True, day + dt.timedelta(26), None)],
        "match_pk string, game_id long, map string, avg_elo double, patch string, mirror boolean, game_date date, game_duration_secs long")
    civs = spark.createDataFrame([("ca", "ash"), ("co", "oak")], "civ_pk string, civ_name string")
    ladder = spark.createDataFrame(
        [("p1", 1, "Ann", "Norway", 2, 1599, 3, 1), ("p2", 2, "Bo", "Norway", 1, 1600, 0, 0), ("p3", 3, "Cy", "Unknown", None, None, None, 2),
         ("p0", 0, "Di", "Norway", 1, 1650, 5, 5)],
        "player_pk string, profile_id long, gaming_name string, country_name string, current_rank long, current_rating long, wins long, losses long")
    sent = spark.createDataFrame(
        [(1, 1, "ash", "0", True), (1, 2, "oak", "1", False), (2, 1, "ash", "0", False), (2, 2, "oak", "1", True),
         (3, 1, "oak", "0", True), (3, 2, "oak", "1", False),
         (3, 99, "oak", "1", False), (7, 1, "oak", "1", False), (2, 1, "elm", "0", True)],  # each lacks one dimension row
        "game_id long, profile_id long, civ string, team string, winner boolean")
    for column in ("match_rating_diff", "new_rating", "old_rating"):
        sent = sent.selectExpr("*", f"CAST(NULL AS long) AS {column}")
    sent = sent.selectExpr("*", "concat(game_id, '~', profile_id) AS id", "'D' AS source", "DATE'2024-01-07' AS file_date")
    dates = gold.dim_date(gold.date_spine(spark))
    fact = gold.fact_player_matches(sent, civs, matches, ladder, dates, AS_OF)
    return {"fact": fact, "matches": matches, "civs": civs, "ladder": ladder, "dates": dates}


def test_the_fact_swaps_keys_and_drops_rows_without_a_dimension(made):
    found = rows(made["fact"].select("fact_pk", "match_fk", "player_fk", "civ_fk", "date_fk", "load_date"))
    assert found == [("1~1", "m1", "p1", "ca", 20240106, AS_OF), ("1~2", "m1", "p2", "co", 20240106, AS_OF),
                     ("2~1", "m2", "p1", "ca", 20240107, AS_OF), ("2~2", "m2", "p2", "co", 20240107, AS_OF),
                     ("3~1", "m3", "p1", "co", 20240201, AS_OF), ("3~2", "m3", "p2", "co", 20240201, AS_OF)]


def test_civ_performance_per_period(made):
    per = lambda grain: rows(star.civ_performance(made["fact"], made["civs"], made["dates"], grain))
    first, second, last = dt.date(2023, 12, 31), dt.date(2024, 1, 7), dt.date(2024, 1, 28)
    assert per("week") == [("ash", first, 1, 1, 1.0), ("ash", second, 1, 0, 0.0),
                           ("oak", first, 1, 0, 0.0), ("oak", second, 1, 1, 1.0), ("oak", last, 2, 1, 0.5)]
    assert per("month") == [("ash", dt.date(2024, 1, 1), 2, 1, 0.5), ("oak", dt.date(2024, 1, 1), 2, 1, 0.5),
                            ("oak", dt.date(2024, 2, 1), 2, 1, 0.5)]


def test_civ_slices(made):
    star_of = (made["fact"], made["matches"], made["civs"])
    assert rows(star.map_civ_win_rates(*star_of)) == [
        ("arid", "ash", 2, 1, 0.5), ("arid", "oak", 2, 1, 0.5), (None, "oak", 2, 1, 0.5)]
    # patch 9 comes before patch 10, though not as text
    assert rows(star.patch_civ_win_rates(*star_of)) == [
        ("10", "ash", 1, 0, 0.0, -1.0), ("10", "oak", 3, 2, 2 / 3, 2 / 3), ("9", "ash", 1, 1, 1.0, None), ("9", "oak", 1, 0, 0.0, None)]
    assert rows(star.elo_bracket_civ_win_rates(*star_of)) == [
        (800, "ash", 1, 1, 1.0), (800, "oak", 1, 0, 0.0), (1000, "ash", 1, 0, 0.0), (1000, "oak", 1, 1, 1.0)]
    assert rows(star.civ_match_duration(*star_of)) == [
        ("ash", 2, 900.0, 1200.0, 600.0, 1200), ("oak", 4, 900.0, 600.0, 1200.0, 1200)]


def test_ladder_reports(made):
    assert [tuple(r) for r in star.top_players(made["ladder"], 2).collect()] == [
        (1, 0, "Di", "Norway", 1, 1650, 5, 5, 0.5), (2, 2, "Bo", "Norway", 1, 1600, 0, 0, None)]
    assert rows(star.country_player_summary(made["ladder"])) == [
        ("Norway", 3, 1, pytest.approx(4849 / 3), 8, 6, 0), ("Unknown", 1, None, None, None, 2, 3)]
    assert rows(star.rating_distribution(made["ladder"])) == [(1500, 1, pytest.approx(1 / 3), 1.0),
                                                              (1600, 2, pytest.approx(2 / 3), pytest.approx(2 / 3))]


def test_rank_movement_between_fetches(spark):
    """Group 5 is seen twice in the last fetch: the smaller rank counts. Group 6 is seen once."""
    fetches = [(1, 1, T0, page([], [stat(5, 9, 1400, wins=3, losses=1), stat(6, 2)])),
               (1, 1, T1, page([], [stat(5, 7, 1450, wins=6, losses=2)])), (2, 101, T1, page([], [stat(5, 8, 1440, wins=5, losses=2)]))]
    pages = spark.createDataFrame(fetches, "page_no long, start long, fetched_at timestamp_ntz, body string")
    assert rows(players.ladder_rank_movement(pages)) == [(5, T0, T1, 9, 7, 1400, 1450, 3, 1)]


@pytest.mark.parametrize("wins, traits", [((9, 1), ("oak", "")), ((8, 2), ("", "")), ((0, 4), ("", "oak"))])
def test_traits_need_a_clear_lead(spark, wins, traits):
    """Of ten games, nine wins lie beyond 1.96 standard errors, eight do not; four losses in a row do."""
    fact = [(f"m{i}", team, civ, (team == "0") == (i < wins[0])) for i in range(sum(wins)) for team, civ in (("0", "ca"), ("1", "co"))]
    fact += [("x", "0", "ca", True), ("x", "1", "ca", False), ("y", "0", "ca", True), ("y", "1", "co", None)]  # neither counts
    civs = spark.createDataFrame([("ca", "ash", "", ""), ("co", "oak", "", ""), ("ce", "elm", "", "")],
                                 "civ_pk string, civ_name string, civ_weaknesses string, civ_strengths string")
    found = rows(star.civ_traits(spark.createDataFrame(fact, "match_fk string, team string, civ_fk string, winner boolean"), civs))
    strong, weak = traits
    turned = {"oak": "ash", "": ""}
    assert found == [("ca", "ash", weak, strong), ("ce", "elm", "", ""), ("co", "oak", turned[strong], turned[weak])]
