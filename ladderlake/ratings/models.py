"""Skill and outcome models over ranked 1v1 results of the star.

* ``civ_strength_ratings`` and ``player_skill_ratings`` fit Bradley-Terry strengths.
* ``win_probability_model`` fits a regularised logistic model of the match outcome on
  the rating difference and civ advantages; ``match_outcome_holdout_score`` trains it
  on earlier weeks and scores later ones against the rating-only Elo expectation.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.functions import week_start
from ladderlake.operators.pairs import opposing_pairs, side_counts
from ladderlake.ratings.bradley_terry import centered, fit_log_strengths, fitted
from ladderlake.session import cut_lineage, stored

ELO_SCALE = 400.0
SKILL_BASE = 1500.0
MAX_ITER = 500
TOLERANCE = 1e-10
CALIBRATION_BINS = 10
HOLDOUT_SCHEMA = ("model string, first_test_week date, train_examples bigint, "
                  "test_examples bigint, log_loss double, accuracy double, brier_score double, "
                  "calibration_error double")


def civ_strength_ratings(fact: DataFrame, dim_civ: DataFrame) -> DataFrame:
    """Bradley-Terry strength per civ from head-to-head pairings (self pairings excluded)."""
    civ = dim_civ.select(F.col("civ_pk").alias("civ_fk"), "civ_name")
    rows = fact.where(F.col("winner").isNotNull()).join(civ, "civ_fk", "inner")
    sides = side_counts(rows, "match_fk", "team", "civ_name")
    pairs = opposing_pairs(sides, "match_fk", "team", "civ_name",
                           entity_condition=lambda a, b: a != b)
    named = stored(pairs.groupBy(F.col("entity").alias("winner"), F.col("opponent").alias("loser"))
                   .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins")), "pairings")  # the fit and the totals read it
    thetas = centered(fit_log_strengths(named.select("winner", "loser",
                                                     F.col("wins").cast("double").alias("wins"))))
    totals = named.groupBy(F.col("winner").alias("civ_name")).agg(
        F.sum("games").alias("games"), F.sum("wins").alias("wins"))
    out = totals.join(thetas.withColumnRenamed("entity", "civ_name"), "civ_name", "left")
    theta = F.coalesce("theta", F.lit(0.0))
    return out.select("civ_name", "games", "wins", F.exp(theta).alias("strength"),
                      theta.alias("log_strength"))


def player_skill_ratings(fact: DataFrame) -> DataFrame:
    """Bradley-Terry skill per player on a rating scale, from decided ranked 1v1 games."""
    rows = fact.select("match_fk", "team", "player_fk", "winner")
    sides = side_counts(rows, "match_fk", "team", "player_fk")
    pairs = opposing_pairs(sides, "match_fk", "team", "player_fk")
    # Only pairs with exactly one winner count: the first row beat the second, or lost to it.
    per_pair = stored(pairs.groupBy("entity", "opponent")
                      .agg(F.sum("beat").alias("wins"), F.sum("beat_by").alias("losses"))
                      .withColumn("games", F.col("wins") + F.col("losses"))
                      .where(F.col("games") > 0), "pairings")  # the fit and the totals read it
    thetas = centered(fit_log_strengths(per_pair.select(
        F.col("entity").alias("winner"), F.col("opponent").alias("loser"),
        F.col("wins").cast("double").alias("wins"))))
    totals = per_pair.groupBy(F.col("entity").alias("player_fk")).agg(
        F.sum("games").alias("games"), F.sum("wins").alias("wins"))
    out = totals.join(thetas.withColumnRenamed("entity", "player_fk"), "player_fk", "left")
    theta = F.coalesce("theta", F.lit(0.0))
    return out.select("player_fk", "games", "wins",
                      (F.lit(SKILL_BASE) + F.lit(ELO_SCALE) * theta / F.lit(math.log(10.0)))
                      .alias("skill"))


def outcome_examples(fact: DataFrame, dim_match: DataFrame, dim_civ: DataFrame) -> DataFrame:
    """One row per decided ranked 1v1 match with one fact row per team.

    Columns ``match_fk, game_date, y, x, civ_0, civ_1``: ``y`` is 1 when team ``'0'``
    won and ``x`` the rating difference in units of 400 points.
    """
    civ = dim_civ.select(F.col("civ_pk").alias("civ_fk"), "civ_name")
    rows = fact.select("match_fk", "team", "winner", "civ_fk").join(civ, "civ_fk", "inner")
    per_match = rows.groupBy("match_fk").agg(
        F.count_if(F.col("team") == "0").alias("_n0"),
        F.count_if(F.col("team") == "1").alias("_n1"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("winner")).alias("_w"),
        F.count_if(~F.col("winner")).alias("_l"),
        F.max(F.when(F.col("team") == "0", F.col("winner"))).alias("_won0"),
        F.max(F.when(F.col("team") == "0", F.col("civ_name"))).alias("civ_0"),
        F.max(F.when(F.col("team") == "1", F.col("civ_name"))).alias("civ_1"))
    valid = per_match.where((F.col("_n0") == 1) & (F.col("_n1") == 1) & (F.col("_n") == 2)
                            & (F.col("_w") == 1) & (F.col("_l") == 1))
    m = dim_match.where(F.col("team_0_elo").isNotNull() & F.col("team_1_elo").isNotNull()).select(
        F.col("match_pk").alias("match_fk"), "game_date", "team_0_elo", "team_1_elo")
    joined = valid.join(m, "match_fk", "inner")
    return joined.select("match_fk", "game_date",
                         F.col("_won0").cast("double").alias("y"),
                         ((F.col("team_0_elo") - F.col("team_1_elo")) / F.lit(ELO_SCALE))
                         .alias("x"), "civ_0", "civ_1")


def _design(examples: DataFrame, civs: list[str]) -> DataFrame:
    """``features = [x, z_c...]`` with ``z_c = [civ_0 = c] - [civ_1 = c]``, a dense vector.

    The civ list is the game's set of civilizations, a small fixed-size dimension.
    """
    z = [(F.col("civ_0") == F.lit(c)).cast("double") - (F.col("civ_1") == F.lit(c)).cast("double")
         for c in civs]
    return examples.withColumn("features", array_to_vector(F.array(F.col("x"), *z)))


def _fit(examples: DataFrame, civs: list[str]):
    n = examples.count()
    lr = LogisticRegression(featuresCol="features", labelCol="y", fitIntercept=False,
                            regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                            standardization=False, maxIter=MAX_ITER, tol=TOLERANCE)
    return fitted(lr, _design(examples, civs))


def _civ_list(examples: DataFrame) -> list[str]:
    rows = (examples.select(F.col("civ_0").alias("c")).union(examples.select("civ_1"))
            .distinct().orderBy("c").collect())
    return [r["c"] for r in rows]


def _chance(coefficients: list[float], civs: list[str]) -> Column:
    """The model's chance that team 0 wins; a civ that it never saw has no advantage."""
    advantage = F.create_map(*[F.lit(v) for pair in zip(civs, coefficients[1:]) for v in pair])
    of = lambda civ: F.coalesce(F.try_element_at(advantage, F.col(civ)), F.lit(0.0))
    return 1.0 / (1.0 + F.exp(-(F.lit(coefficients[0]) * F.col("x") + of("civ_0") - of("civ_1"))))


def win_probability_model(fact: DataFrame, dim_match: DataFrame, dim_civ: DataFrame) -> DataFrame:
    """Coefficients of ``P(team 0 wins) = sigmoid(b x + sum_c a_c z_c)``, L2 weight 1/2, no intercept.

    MLlib minimises the mean log loss plus ``regParam / 2 * ||w||^2``; with
    ``regParam = 1 / n`` that is the total log loss plus ``||w||^2 / 2``, scaled by ``1 / n``.
    """
    examples = cut_lineage(outcome_examples(fact, dim_match, dim_civ))
    civs = _civ_list(examples)
    names = ["rating_diff"] + civs
    spark = fact.sparkSession
    if examples.limit(1).count() == 0:
        # with no examples the penalty alone is minimised, at zero
        return spark.createDataFrame([(n, 0.0) for n in names], "feature string, coefficient double")
    model = _fit(examples, civs)
    coef = model.coefficients.toArray().tolist()
    return spark.createDataFrame(list(zip(names, [float(c) for c in coef])),
                                 "feature string, coefficient double")


def _scores(pred: DataFrame, p: str, model: str) -> DataFrame:
    """Log loss, accuracy, Brier score and expected calibration error of probabilities ``p``.

    Sums are taken per probability bin first, then over bins, so every metric comes
    from one two-level aggregation.
    """
    eps = 1e-15
    pc = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("y") * F.log(pc) + (1 - F.col("y")) * F.log(1 - pc))
    hit = F.when((F.col(p) >= 0.5) == (F.col("y") == 1.0), 1.0).otherwise(0.0)
    binned = pred.withColumn("_bin", F.least(F.floor(F.col(p) * CALIBRATION_BINS),
                                             F.lit(CALIBRATION_BINS - 1)))
    per_bin = binned.groupBy("_bin").agg(
        F.count(F.lit(1)).alias("_nb"), F.sum(p).alias("_sp"), F.sum("y").alias("_sy"),
        F.sum(loss).alias("_loss"), F.sum(hit).alias("_hit"),
        F.sum((F.col(p) - F.col("y")) ** 2).alias("_sq"))
    n = F.sum("_nb")
    return per_bin.agg(
        n.alias("test_examples"), (F.sum("_loss") / n).alias("log_loss"),
        (F.sum("_hit") / n).alias("accuracy"), (F.sum("_sq") / n).alias("brier_score"),
        (F.sum(F.abs(F.col("_sp") - F.col("_sy"))) / n).alias("calibration_error"),
    ).select(F.lit(model).alias("model"), "*")


def match_outcome_holdout_score(fact: DataFrame, dim_match: DataFrame, dim_civ: DataFrame,
                                holdout_share: float = 0.25) -> DataFrame:
    """Train on earlier weeks, score the later ``holdout_share`` of weeks.

    One row per model (``logistic`` and the ``rating_only`` Elo expectation): the first
    test week, the number of training and test examples, log loss, accuracy, Brier
    score and expected calibration error over ten probability bins.
    """
    examples = cut_lineage(outcome_examples(fact, dim_match, dim_civ).withColumn(
        "week", week_start("game_date")))
    weeks = [r["week"] for r in examples.select("week").distinct().orderBy("week").collect()
             if r["week"] is not None]
    if len(weeks) < 2:
        # nothing to hold out: no score can be reported
        return fact.sparkSession.createDataFrame([], HOLDOUT_SCHEMA)
    n_test = max(1, int(round(len(weeks) * holdout_share)))
    cutoff = weeks[-n_test]
    train = examples.where(F.col("week") < F.lit(cutoff))
    test = examples.where(F.col("week") >= F.lit(cutoff))
    civs = _civ_list(train)
    pred = test.withColumn("p_model", _chance(_fit(train, civs).coefficients.toArray().tolist(), civs))
    pred = pred.withColumn("p_elo", 1.0 / (1.0 + F.pow(F.lit(10.0), -F.col("x"))))
    n_train = train.count()
    out = _scores(pred, "p_model", "logistic").unionByName(_scores(pred, "p_elo", "rating_only"))
    return out.select("model", F.lit(cutoff).alias("first_test_week"),
                      F.lit(n_train).cast("long").alias("train_examples"), "test_examples",
                      "log_loss", "accuracy", "brier_score", "calibration_error")

