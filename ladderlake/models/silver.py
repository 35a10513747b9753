"""Silver tables: business rules on top of bronze.

``silver_matches`` and ``silver_player_matches`` keep history (upserted by key and
partitioned by ``file_date``); ``silver_player_stats`` is replaced on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.functions import decimal_to_long, duration_prefix_secs, epoch_to_timestamp, \
    surrogate_key
from ladderlake.operators.joins import lookup_with_default

RANKED_1V1 = "random_map"
UNKNOWN_COUNTRY = "Unknown"

SILVER_MATCH_COLUMNS = ["game_id", "map", "game_type", "game_speed", "starting_age",
                        "num_players", "avg_elo", "game_duration_secs", "actual_duration_secs",
                        "game_started_timestamp", "game_date", "team_0_elo", "team_1_elo",
                        "leaderboard", "mirror", "patch", "rsrc", "ldts", "source", "file_date"]
SILVER_PLAYER_MATCH_COLUMNS = ["id", "game_id", "team", "profile_id", "civ", "winner",
                               "match_rating_diff", "new_rating", "old_rating", "source",
                               "file_date"]
PLAYER_STATS_COLUMNS = ["profile_id", "gaming_name", "country_code", "country_name",
                        "statgroup_id", "wins", "losses", "current_rank", "current_rating",
                        "last_match_date", "ldts", "rsrc", "source"]


def silver_matches(bronze: DataFrame) -> DataFrame:
    """Ranked 1v1 matches with seconds, game date and integer team ratings.

    Seconds follow the warehouse's four-digit prefix rule (``duration_prefix_secs``).
    """
    derived = {
        "game_duration_secs": duration_prefix_secs("duration"),
        "actual_duration_secs": duration_prefix_secs("irl_duration"),
        "game_started_timestamp": F.col("started_timestamp"),
        "game_date": F.to_date("started_timestamp"),
        "team_0_elo": decimal_to_long("team_0_elo"),
        "team_1_elo": decimal_to_long("team_1_elo"),
    }
    ranked = bronze.where(F.col("leaderboard") == F.lit(RANKED_1V1))
    return ranked.select(*[derived.get(c, F.col(c)).alias(c) for c in SILVER_MATCH_COLUMNS])


def silver_player_matches(bronze: DataFrame) -> DataFrame:
    """One row per game and known player on every leaderboard, keyed by a hashed id."""
    known = bronze.where(F.col("profile_id").isNotNull())
    return known.select(surrogate_key("game_id", "profile_id").alias("id"),
                        *SILVER_PLAYER_MATCH_COLUMNS[1:])


def silver_player_stats(leaderboards: DataFrame, statgroups: DataFrame,
                        country_codes: DataFrame) -> DataFrame:
    """Ladder standing joined to the member's name and country.

    Stats join members on ``statgroup_id = personal_statgroup_id`` (inner). Country codes
    are matched exactly; a miss or a NULL code gives ``'Unknown'``.
    """
    stats = leaderboards.select("statgroup_id", "wins", "losses",
                                F.col("rank").alias("current_rank"),
                                F.col("rating").alias("current_rating"),
                                epoch_to_timestamp("lastmatchdate").alias("last_match_date"),
                                "ldts", "rsrc", "source")
    members = statgroups.select("profile_id", F.col("alias").alias("gaming_name"),
                                F.col("country").alias("country_code"),
                                F.col("personal_statgroup_id").alias("statgroup_id"))
    joined = stats.join(members, "statgroup_id", "inner")
    lookup = country_codes.select(F.col("country_code"), F.col("country").alias("country_name"))
    named = lookup_with_default(joined, lookup, "country_code", "country_name", UNKNOWN_COUNTRY)
    return named.select(*PLAYER_STATS_COLUMNS)
