"""Civ strengths per game patch, with standard errors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.operators.pairs import opposing_pairs, side_counts

ROUNDS = 100
TOLERANCE = 1e-10


def log_strengths(wins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centred Bradley-Terry log strengths and their standard errors.

    ``wins[i, j]`` counts wins of i over j. Each entity also wins and loses once against a strength of
    1, so the likelihood has one maximum, which Newton's method finds. The errors follow
    from the second derivatives there, carried through the centring.
    """
    n = len(wins)
    theta, games = np.zeros(n), wins + wins.T
    for _ in range(ROUNDS):
        chance = 1 / (1 + np.exp(theta[None, :] - theta[:, None]))
        prior = 1 / (1 + np.exp(-theta))
        slope = wins.sum(axis=1) - (games * chance).sum(axis=1) + 1 - 2 * prior
        spread = games * chance * (1 - chance)
        bend = np.diag(spread.sum(axis=1) + 2 * prior * (1 - prior)) - spread
        if np.abs(slope).max() < TOLERANCE * (1 + games.sum()):
            break
        step = np.linalg.solve(bend, slope)
        theta += step / max(1.0, np.abs(step).max())  # long steps may pass the maximum
    else:
        raise RuntimeError(f"no maximum after {ROUNDS} rounds")
    centre = np.eye(n) - 1 / n
    return centre @ theta, np.sqrt(np.diag(centre @ np.linalg.inv(bend) @ centre))


def _fit_patch(results: pd.DataFrame) -> pd.DataFrame:
    """One patch's rows; it has as many results as pairs of civs at most."""
    civs = sorted({*results["civ"], *results["opponent"]})
    place = {c: i for i, c in enumerate(civs)}
    wins = np.zeros((len(civs), len(civs)))
    np.add.at(wins, (results["civ"].map(place), results["opponent"].map(place)), results["wins"])
    theta, error = log_strengths(wins)
    return pd.DataFrame({"patch": results["patch"].iloc[0], "civ_name": civs,
                         "games": (wins + wins.T).sum(axis=1).astype("int64"), "wins": wins.sum(axis=1).astype("int64"),
                         "log_strength": theta, "std_error": error})


def civ_strength_by_patch(fact: DataFrame, dim_match: DataFrame, dim_civ: DataFrame) -> DataFrame:
    """Strength of every civ in every patch it played in, and how it changed since the one before.

    ``change_error`` is the standard error of ``change``; both are NULL in a civ's first patch.
    """
    civ = dim_civ.select(F.col("civ_pk").alias("civ_fk"), "civ_name")
    patch = dim_match.where("patch IS NOT NULL").select(F.col("match_pk").alias("match_fk"), "patch")
    sides = side_counts(fact.join(civ, "civ_fk"), "match_fk", "team", "civ_name")
    pairs = opposing_pairs(sides, "match_fk", "team", "civ_name", entity_condition=lambda a, b: a != b)
    results = (pairs.where("beat > 0").join(patch, "match_fk")
               .groupBy("patch", F.col("entity").alias("civ"), "opponent").agg(F.sum("beat").alias("wins")))
    fitted = results.groupBy("patch").applyInPandas(
        _fit_patch, "patch string, civ_name string, games long, wins long, log_strength double, std_error double")
    by_patch = Window.partitionBy("civ_name").orderBy(F.col("patch").try_cast("long"))  # one row per patch
    earlier = lambda c: F.lag(c).over(by_patch)
    return fitted.select("*", (F.col("log_strength") - earlier("log_strength")).alias("change"),
                         F.sqrt(F.col("std_error") ** 2 + earlier("std_error") ** 2).alias("change_error"))
