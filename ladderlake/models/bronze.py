"""Raw views and bronze tables: landed records, lineage and types.

Raw views keep the landed columns unchanged and only remove exact repeats within the
load window. Bronze tables type and flatten them and are replaced on every run; they
never deduplicate by business key (a game re-sent in a later file stays twice), except
the ladder tables, which keep the newest row per statgroup or player.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.functions import round_half_up_long, to_array, to_decimal2
from ladderlake.operators.dedup import distinct_rows, latest_by_key
from ladderlake.operators.filters import in_load_window
from ladderlake.sources import ladder
from ladderlake.sources.tables import MATCH_COLUMNS, PLAYER_COLUMNS, with_file_date

MATCH_SOURCE = "MATCH_DUMPS"

BRONZE_MATCH_COLUMNS = ["avg_elo", "duration", "game_id", "game_speed", "game_type",
                        "irl_duration", "leaderboard", "map", "mirror", "num_players", "patch",
                        "raw_match_type", "replay_enhanced", "started_timestamp",
                        "starting_age", "team_0_elo", "team_1_elo"]
BRONZE_PLAYER_COLUMNS = ["civ", "game_id", "match_rating_diff", "new_rating", "old_rating",
                         "profile_id", "replay_summary_raw", "team", "winner"]
LINEAGE = ["rsrc", "ldts", "source", "file_date"]

LEADERBOARD_COLUMNS = sorted(n for n, _, _ in ladder.STAT_FIELDS)
STATGROUP_COLUMNS = ["id", "group_name", "type", "profile_id", "name", "alias",
                     "personal_statgroup_id", "xp", "level", "leaderboardregion_id", "country"]


def raw_dumps(dumps: DataFrame, columns: list[str], start: dt.date | None,
              end: dt.date | None, source: str = MATCH_SOURCE) -> DataFrame:
    """Distinct landed records of the load window ``(start, end]``, plus ``source`` and ``file_date``.

    The window filter comes first, so it prunes partitions of a landing and shrinks
    the one shuffle the whole-row ``DISTINCT`` needs.
    """
    dumps = with_file_date(dumps)
    windowed = in_load_window(dumps, "file_date", start, end).select(*columns, "file_date")
    return distinct_rows(windowed).select(*columns, F.lit(source).alias("source"), "file_date")


def raw_matches(match_dumps: DataFrame, start, end) -> DataFrame:
    return raw_dumps(match_dumps, MATCH_COLUMNS, start, end)


def raw_players(player_dumps: DataFrame, start, end) -> DataFrame:
    return raw_dumps(player_dumps, PLAYER_COLUMNS, start, end)


def bronze_matches(raw: DataFrame) -> DataFrame:
    """Typed match records: Elo as ``decimal(38,2)``, patch and match type as text."""
    typed = {
        "avg_elo": to_decimal2("avg_elo"),
        "team_0_elo": to_decimal2("team_0_elo"),
        "team_1_elo": to_decimal2("team_1_elo"),
        "patch": F.col("patch").cast("string"),
        "raw_match_type": F.when(~F.isnan("raw_match_type"),
                                 F.col("raw_match_type").cast("string")),
    }
    return raw.select(*[typed.get(c, F.col(c)).alias(c) for c in BRONZE_MATCH_COLUMNS],
                      *LINEAGE)


def bronze_players(raw: DataFrame) -> DataFrame:
    """Typed player records: ids and rating difference rounded to bigint, team as text."""
    typed = {
        "profile_id": round_half_up_long("profile_id"),
        "match_rating_diff": round_half_up_long("match_rating_diff"),
        "team": F.col("team").cast("string"),
        "replay_summary_raw": to_array("replay_summary_raw"),
    }
    return raw.select(*[typed.get(c, F.col(c)).alias(c) for c in BRONZE_PLAYER_COLUMNS],
                      *LINEAGE)


def bronze_leaderboards(pages: DataFrame | ladder.LadderResponses | ladder.LandedPages) -> DataFrame:
    """Newest typed standing per ``statgroup_id`` from the landed ladder pages.

    Ties on landing time go to the larger page number, then to the larger values of
    the remaining columns.
    """
    cands = ladder.typed_pages(pages).stats_candidates
    cols = LEADERBOARD_COLUMNS + ["rsrc", "ldts", "source"]
    tiebreak = [c for c in cols if c not in ("statgroup_id", "ldts")]
    newest = latest_by_key(cands.select(*cols, "page_no"), ["statgroup_id"],
                           ["ldts", "page_no"], tiebreak)
    return newest.select(*cols)


def bronze_statgroups(pages: DataFrame | ladder.LadderResponses | ladder.LandedPages) -> DataFrame:
    """Newest typed member row per ``profile_id`` (NULL ids form one group)."""
    cands = ladder.typed_pages(pages).member_candidates
    cols = STATGROUP_COLUMNS + ["rsrc", "ldts", "source"]
    tiebreak = [c for c in cols if c not in ("profile_id", "ldts")]
    newest = latest_by_key(cands.select(*cols, "page_no"), ["profile_id"],
                           ["ldts", "page_no"], tiebreak)
    return newest.select(*cols)
