"""Opposing-side pairings within a match, without emitting row pairs.

Two rows of one match on different teams form a *pairing*. Rows are first reduced to
one row per ``(match, team, entity)`` with their count and wins, and only those
aggregates are paired. A match's pairings are then counted as products of the
counts, so repeated rows of one match multiply numbers, never rows, and the join's
fan-out per match is bounded by the distinct teams and entities in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_counts(rows: DataFrame, match: str, team: str, entity: str,
                winner: str = "winner") -> DataFrame:
    """``match, team, entity, n, w, l``: rows, rows with ``winner`` true and rows with it false."""
    return (rows.groupBy(match, team, entity)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(winner)).alias("w"),
                 F.count_if(~F.col(winner)).alias("l")))


def opposing_pairs(sides: DataFrame, match: str, team: str, entity: str,
                   entity_condition=None) -> DataFrame:
    """Ordered pairings of entities on different teams of one match.

    Output ``match, entity, opponent, games, wins, opponent_wins, beat, beat_by`` where ``games``
    counts row pairs, ``wins`` those whose first row won, ``opponent_wins`` those whose
    second row won, ``beat`` those where the first row won and the second lost, and
    ``beat_by`` those where it was the other way round.
    ``entity_condition(a, b)`` may restrict which entity pairs count.
    """
    a = sides.select(F.col(match).alias("_m"), F.col(team).alias("_ta"),
                     F.col(entity).alias("entity"), F.col("n").alias("_na"),
                     F.col("w").alias("_wa"), F.col("l").alias("_la"))
    b = sides.select(F.col(match).alias("_mb"), F.col(team).alias("_tb"),
                     F.col(entity).alias("opponent"), F.col("n").alias("_nb"),
                     F.col("w").alias("_wb"), F.col("l").alias("_lb"))
    cond = (F.col("_m") == F.col("_mb")) & (F.col("_ta") != F.col("_tb"))
    if entity_condition is not None:
        cond = cond & entity_condition(F.col("entity"), F.col("opponent"))
    joined = a.join(b, cond, "inner")
    return joined.select(F.col("_m").alias(match), "entity", "opponent",
                         (F.col("_na") * F.col("_nb")).alias("games"),
                         (F.col("_wa") * F.col("_nb")).alias("wins"),
                         (F.col("_na") * F.col("_wb")).alias("opponent_wins"),
                         (F.col("_wa") * F.col("_lb")).alias("beat"),
                         (F.col("_la") * F.col("_wb")).alias("beat_by"))
