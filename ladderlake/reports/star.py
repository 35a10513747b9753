"""Reports over the gold star: who the top players are, which civ counters which,
and how each civ performs over time and across maps, patches and rating brackets.

All reports are grouped aggregations over the fact table joined to its dimensions;
top-k steps rank only the already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.functions import month_start, safe_ratio, week_start
from ladderlake.operators.pairs import opposing_pairs, side_counts


def _games_wins(df: DataFrame, *keys: str) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("winner")).alias("wins"))
            .withColumn("win_rate", safe_ratio("wins", "games")))


def _with_civ_name(fact: DataFrame, dim_civ: DataFrame) -> DataFrame:
    civ = dim_civ.select(F.col("civ_pk").alias("civ_fk"), "civ_name")
    return fact.join(civ, "civ_fk", "inner")


def _with_match(fact: DataFrame, dim_match: DataFrame, *cols: str) -> DataFrame:
    m = dim_match.select(F.col("match_pk").alias("match_fk"), *cols)
    return fact.join(m, "match_fk", "inner")


def sliced(fact: DataFrame, dim_match: DataFrame | None = None,
           dim_player: DataFrame | None = None, matches_where=None,
           players_where=None) -> DataFrame:
    """Fact rows whose match and player satisfy optional predicates on dimension columns.

    ``matches_where`` filters ``dim_match`` (map, patch, avg_elo, game_date...),
    ``players_where`` filters ``dim_player`` (country_name, current_rating...); each is a
    ``Column`` or SQL text and is applied as a semi-join, so the fact is never widened.
    """
    if matches_where is not None:
        keep = dim_match.where(matches_where).select(F.col("match_pk").alias("match_fk"))
        fact = fact.join(keep, "match_fk", "left_semi")
    if players_where is not None:
        keep = dim_player.where(players_where).select(F.col("player_pk").alias("player_fk"))
        fact = fact.join(keep, "player_fk", "left_semi")
    return fact


def top_players(dim_player: DataFrame, k: int = 10, where=None) -> DataFrame:
    """The best ``k`` ladder players by current rank, ties to the smaller profile id.

    ``where`` optionally slices the ladder first, e.g. ``"country_name = 'Norway'"``.
    """
    ranked = dim_player.where(F.col("current_rank").isNotNull())
    if where is not None:
        ranked = ranked.where(where)
    top = ranked.orderBy("current_rank", "profile_id").limit(k)
    pos = F.row_number().over(Window.orderBy("current_rank", "profile_id")).cast("long")
    return top.select(
        pos.alias("position"), "profile_id", "gaming_name", "country_name", "current_rank",
        "current_rating", "wins", "losses",
        F.try_divide(F.col("wins").cast("double"),
                     (F.col("wins") + F.col("losses")).cast("double")).alias("win_rate"))


def civ_pairings(fact: DataFrame, dim_civ: DataFrame, dim_match: DataFrame | None = None,
                 exclude_mirror: bool = False) -> DataFrame:
    """Civ-versus-civ pairings per match: ``match_fk, civ, opponent_civ, games, wins``.

    Civ names are attached to the fact rows once, before pairing, so the pairs need
    no further dimension joins.
    """
    rows = _with_civ_name(fact, dim_civ)
    if exclude_mirror:
        rows = _with_match(rows, dim_match, "mirror").where(~F.coalesce(F.col("mirror"),
                                                                         F.lit(False)))
    sides = side_counts(rows, "match_fk", "team", "civ_name")
    pairs = opposing_pairs(sides, "match_fk", "team", "civ_name")
    return pairs.select("match_fk", F.col("entity").alias("civ"),
                        F.col("opponent").alias("opponent_civ"), "games", "wins")


def civ_matchup_matrix(fact: DataFrame, dim_civ: DataFrame) -> DataFrame:
    """Games, wins and win rate for every civ pairing seen, mirror matches included."""
    pairs = civ_pairings(fact, dim_civ)
    return (pairs.groupBy("civ", "opponent_civ")
            .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
            .withColumn("win_rate", safe_ratio("wins", "games")))


def civ_traits(fact: DataFrame, dim_civ: DataFrame, z: float = 1.96) -> DataFrame:
    """``dim_civ`` with the civs that each one reliably beats or loses to, by name.

    An opponent counts where the share of decided games won lies beyond one half by more than ``z``
    standard errors, so one civ's strength is always the other's weakness.
    """
    sides = side_counts(_with_civ_name(fact, dim_civ), "match_fk", "team", "civ_name")
    pairs = opposing_pairs(sides, "match_fk", "team", "civ_name", entity_condition=lambda a, b: a != b)
    side = lambda civ, other, sign: F.struct(F.col(civ).alias("civ_name"), F.col(other).alias("other"),
                                             (F.col("beat") * sign).alias("lead"))
    leads = (pairs.select("beat", F.explode(F.array(side("entity", "opponent", 1), side("opponent", "entity", -1))).alias("s"))
             .groupBy("s.civ_name", "s.other").agg(F.sum("s.lead").alias("lead"), F.sum("beat").alias("games")))
    clear = F.lit(z) * F.sqrt("games")
    names = lambda which: F.array_join(F.array_sort(F.collect_list(F.when(which, F.col("other")))), ", ")
    traits = leads.groupBy("civ_name").agg(names(F.col("lead") > clear).alias("strong"), names(-F.col("lead") > clear).alias("weak"))
    filled = {"civ_strengths": F.coalesce("strong", F.lit("")), "civ_weaknesses": F.coalesce("weak", F.lit(""))}
    return dim_civ.join(traits, "civ_name", "left").select(*[filled.get(c, F.col(c)).alias(c) for c in dim_civ.columns])


def counter_picks(fact: DataFrame, dim_match: DataFrame, dim_civ: DataFrame, k: int = 3,
                  min_games: int = 1, matches_where=None, dim_player: DataFrame | None = None,
                  players_where=None) -> DataFrame:
    """For each opposing civ, the ``k`` civs with the best win rate against it.

    Mirror matches are excluded; ties go to more games, then to the civ name. The
    optional predicates slice the matches and players first (see ``sliced``).
    """
    fact = sliced(fact, dim_match, dim_player, matches_where, players_where)
    pairs = civ_pairings(fact, dim_civ, dim_match, exclude_mirror=True)
    totals = (pairs.groupBy("civ", "opponent_civ")
              .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
              .withColumn("win_rate", safe_ratio("wins", "games"))
              .where(F.col("games") >= min_games))
    order = Window.partitionBy("opponent_civ").orderBy(F.desc("win_rate"), F.desc("games"),
                                                       F.asc("civ"))
    ranked = totals.withColumn("position", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("position") <= k).select(
        "opponent_civ", "position", "civ", "games", "wins", "win_rate")


def civ_performance(fact: DataFrame, dim_civ: DataFrame, dim_date: DataFrame,
                    grain: str = "week", dim_match: DataFrame | None = None,
                    matches_where=None, dim_player: DataFrame | None = None,
                    players_where=None) -> DataFrame:
    """Games, wins and win rate per civ per day, Sunday-start week or month.

    The optional predicates slice the matches and players first (see ``sliced``).
    """
    fact = sliced(fact, dim_match, dim_player, matches_where, players_where)
    dates = dim_date.select(F.col("date_pk").alias("date_fk"), "date")
    rows = _with_civ_name(fact, dim_civ).join(F.broadcast(dates), "date_fk", "inner")
    period = {"day": F.col("date"), "week": week_start("date"), "month": month_start("date")}
    if grain not in period:
        raise ValueError(f"grain must be one of {sorted(period)}, not {grain!r}")
    rows = rows.withColumn("period_start", period[grain])
    return _games_wins(rows, "civ_name", "period_start")


def map_civ_win_rates(fact: DataFrame, dim_match: DataFrame, dim_civ: DataFrame,
                      min_games: int = 1) -> DataFrame:
    rows = _with_civ_name(_with_match(fact, dim_match, "map"), dim_civ)
    return _games_wins(rows, "map", "civ_name").where(F.col("games") >= min_games)


def patch_civ_win_rates(fact: DataFrame, dim_match: DataFrame, dim_civ: DataFrame) -> DataFrame:
    """Civ win rates per patch, with the change since the civ's previous patch."""
    rows = _with_civ_name(_with_match(fact, dim_match, "patch"), dim_civ)
    rates = _games_wins(rows, "patch", "civ_name")
    prev = Window.partitionBy("civ_name").orderBy(F.col("patch").try_cast("long"), "patch")
    return rates.withColumn("win_rate_change",
                            F.col("win_rate") - F.lag("win_rate").over(prev))


def elo_bracket_civ_win_rates(fact: DataFrame, dim_match: DataFrame, dim_civ: DataFrame,
                              width: int = 200) -> DataFrame:
    rows = _with_civ_name(_with_match(fact, dim_match, "avg_elo"), dim_civ)
    rows = rows.where(F.col("avg_elo").isNotNull()).withColumn(
        "bracket_low", (F.floor(F.col("avg_elo") / F.lit(width)) * F.lit(width)).cast("long"))
    return _games_wins(rows, "bracket_low", "civ_name")


def civ_match_duration(fact: DataFrame, dim_match: DataFrame, dim_civ: DataFrame) -> DataFrame:
    """Game length per civ (four-digit rule seconds), overall and by result."""
    rows = _with_civ_name(_with_match(fact, dim_match, "game_duration_secs"), dim_civ)
    secs = F.col("game_duration_secs")
    return rows.groupBy("civ_name").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(secs).alias("mean_secs"),
        F.avg(F.when(F.col("winner"), secs)).alias("win_mean_secs"),
        F.avg(F.when(~F.col("winner"), secs)).alias("loss_mean_secs"),
        F.max(secs).alias("max_secs"))


def player_match_history(fact: DataFrame, dim_match: DataFrame,
                         dim_player: DataFrame) -> DataFrame:
    """Per ladder player: games, wins, first and last game, net rating change, latest rating."""
    players = dim_player.select(F.col("player_pk").alias("player_fk"), "profile_id")
    rows = _with_match(fact, dim_match, "game_started_timestamp").join(players, "player_fk")
    ts = F.col("game_started_timestamp")
    both = F.col("new_rating").isNotNull() & F.col("old_rating").isNotNull()
    return rows.groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("winner")).alias("wins"),
        F.min(ts).alias("first_game"),
        F.max(ts).alias("last_game"),
        F.sum(F.when(both, F.col("new_rating") - F.col("old_rating"))).alias("net_change"),
        F.max_by(F.col("new_rating"), F.struct(ts, F.col("match_fk"))).alias("latest_rating"))


def country_player_summary(dim_player: DataFrame) -> DataFrame:
    rank = F.col("current_rank")
    best = F.struct(rank.isNull(), rank, F.col("profile_id"))
    return dim_player.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("players"),
        F.min(rank).alias("best_rank"),
        F.avg("current_rating").alias("mean_rating"),
        F.sum("wins").alias("wins"),
        F.sum("losses").alias("losses"),
        F.min_by("profile_id", best).alias("top_profile_id"))


def rating_distribution(dim_player: DataFrame, width: int = 100) -> DataFrame:
    """Players per rating bucket with their share and the share at or above the bucket."""
    rated = dim_player.where(F.col("current_rating").isNotNull()).withColumn(
        "bucket_low", (F.floor(F.col("current_rating") / F.lit(width)) * F.lit(width))
        .cast("long"))
    buckets = rated.groupBy("bucket_low").agg(F.count(F.lit(1)).alias("players"))
    # The bucket table has one row per rating bucket, so a global window over it is small.
    everyone = Window.partitionBy()
    above = Window.orderBy(F.desc("bucket_low")).rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    total = F.sum("players").over(everyone)
    return buckets.select("bucket_low", "players", safe_ratio("players", total).alias("share"),
                          safe_ratio(F.sum("players").over(above), total)
                          .alias("share_at_or_above"))


def ladder_rating_reconciliation(dim_player: DataFrame, history: DataFrame) -> DataFrame:
    """Published ladder rating against the rating after the player's latest ranked match."""
    ladder = dim_player.select("profile_id", F.col("current_rating").alias("ladder_rating"),
                               "last_match_date")
    played = history.select("profile_id", F.col("latest_rating").alias("match_rating"),
                            "last_game")
    joined = ladder.join(played, "profile_id", "inner")
    return joined.select("profile_id", "ladder_rating", "match_rating",
                         (F.col("ladder_rating") - F.col("match_rating")).alias("difference"),
                         "last_game", "last_match_date")


def ladder_activity_gap(dim_player: DataFrame, history: DataFrame, min_days: int = 7) -> DataFrame:
    """Ladder players whose ladder shows a match much later than any in the dumps.

    A gap of ``min_days`` or more between the ladder's last match time and the last
    ranked match found in the star points at games the weekly dumps are missing.
    Players with no ranked match in the star are listed with a NULL ``last_game``.
    """
    ladder = dim_player.where(F.col("last_match_date").isNotNull()).select(
        "profile_id", "gaming_name", "last_match_date")
    played = history.select("profile_id", "last_game", "games")
    joined = ladder.join(played, "profile_id", "left")
    gap = F.datediff(F.to_date("last_match_date"), F.to_date("last_game"))
    return (joined.select("profile_id", "gaming_name", "last_match_date", "last_game",
                          F.coalesce("games", F.lit(0)).alias("games"),
                          gap.cast("long").alias("gap_days"))
            .where(F.col("last_game").isNull() | (F.col("gap_days") >= min_days)))
