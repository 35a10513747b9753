"""Bradley-Terry strengths fitted by L-BFGS over distributed tables.

Model: ``P(a beats b) = s_a / (s_a + s_b)``, i.e. ``sigmoid(theta_a - theta_b)`` with
``theta = ln s``. Every entity also gets one win and one loss against a virtual
opponent of strength 1 (``theta = 0``), which makes the likelihood strictly concave,
so the maximiser exists and is unique even for an entity that never lost.

Strengths can be as many as players, so they stay in a table with one row per entity. Each round
joins them to the pairs that met, sums every entity's slope and curvature, and stores the
table anew; only a few sums over all rows reach the driver. A fit that has not
converged raises ``NotConvergedError``.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ladderlake.session import stored

MAX_ITER = 1000
TOLERANCE = 1e-8  # the longest step, in log strength, that curvature still asks for at the optimum
LEAST_BEND = 0.001  # per game; less curvature, as of one-sided records, would ask for endless steps
MEMORY = 5  # earlier steps that shape the next one
ROUNDING = 1e-10  # by how much of itself a loss may seem to rise


class NotConvergedError(RuntimeError):
    """A fit stopped before it reached its optimum."""


def fitted(estimator: LogisticRegression, examples: DataFrame) -> LogisticRegressionModel:
    """The estimator's model of ``examples``, which must have converged."""
    model = estimator.fit(examples)
    if model.summary.totalIterations >= estimator.getMaxIter():
        raise NotConvergedError(f"no optimum after {estimator.getMaxIter()} iterations")
    return model


def _numbered(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``entity, id, won`` per entity, and ``id, opponent, games`` per pair that played, from both sides."""
    sides = results.selectExpr("inline(array(struct(winner AS entity, wins AS won), struct(loser AS entity, 0D AS won)))")
    entities = stored(sides.groupBy("entity").agg(F.sum("won").alias("won"))
                      .withColumn("id", F.monotonically_increasing_id()), "entities")
    number = lambda name, of: entities.select(F.col("entity").alias(of), F.col("id").alias(name))
    games = results.where("wins > 0").join(number("a", "winner"), "winner").join(number("b", "loser"), "loser")
    pairs = (games.selectExpr("inline(array(struct(a AS id, b AS opponent, wins), struct(b AS id, a AS opponent, wins)))")
             .groupBy("opponent", "id").agg(F.sum("wins").alias("games")))
    return entities, stored(pairs, "pairs")


def _evaluated(moved: DataFrame, pairs: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """``moved`` with the loss's slope and curvature at each ``theta``, stored, and the sums that the next step needs."""
    met = (pairs.join(moved.selectExpr("id AS opponent", "theta AS theirs"), "opponent")
           .join(moved.select("id", "theta"), "id")
           .selectExpr("id", "games", "1 / (1 + exp(theirs - theta)) AS chance",
                       "greatest(theta, theirs) + log1p(exp(-abs(theta - theirs))) AS both"))
    sums = met.groupBy("id").agg(F.expr("sum(games * chance) AS expected"), F.expr("sum(games * both) / 2 AS loss"),
                                 F.expr(f"sum(games * greatest(chance * (1 - chance), {LEAST_BEND})) AS spread"))
    prior = "1 / (1 + exp(-theta))"
    out = moved.join(sums, "id", "left").selectExpr(
        *[c for c in moved.columns if c != "before"],
        f"coalesce(expected, 0D) - won + 2 * {prior} - 1 AS slope",
        f"coalesce(spread, 0D) + 2 * greatest({prior} * (1 - {prior}), {LEAST_BEND}) AS bend",
        "coalesce(loss, 0D) - won * theta + abs(theta) + 2 * log1p(exp(-abs(theta))) AS loss", "before")
    out = out.withColumn("y0", F.expr("slope - before")).drop("before")
    steps = [k for k in range(MEMORY) if f"s{k}" in out.columns]
    products = {"loss": "sum(loss)", "longest": "max(abs(slope / bend))", "gg": "sum(slope * slope / bend)"}
    for k in steps:
        products |= {f"sg{k}": f"sum(s{k} * slope)", f"yg{k}": f"sum(y{k} * slope / bend)"}
        products |= {f"sy{k}{j}": f"sum(s{k} * y{j})" for j in steps}
        products |= {f"yy{k}{j}": f"sum(y{k} * y{j} / bend)" for j in steps}
    seen = Observation()
    out = stored(out.observe(seen, *[F.expr(f"{e} AS {name}") for name, e in products.items()]), "strengths")
    return out, seen.get


def _direction(steps: int, dot: dict[str, float]) -> tuple[str, float]:
    """The L-BFGS step as SQL over a row's own columns, and the loss's slope along it."""
    a, c = [0.0] * steps, [0.0] * steps
    for k in range(steps):  # newest first
        a[k] = (dot[f"sg{k}"] - sum(a[j] * dot[f"sy{k}{j}"] for j in range(k))) / dot[f"sy{k}{k}"]
    for k in reversed(range(steps)):
        along = dot[f"yg{k}"] - sum(a[j] * dot[f"yy{k}{j}"] for j in range(steps))
        along += sum(c[j] * dot[f"sy{j}{k}"] for j in range(k + 1, steps))
        c[k] = a[k] - along / dot[f"sy{k}{k}"]
    left = "".join(f" - {a[k]!r}D * y{k}" for k in range(steps))
    back = "".join(f" - {c[k]!r}D * s{k}" for k in range(steps))
    falls = dot["gg"] - sum(a[k] * dot[f"yg{k}"] - c[k] * dot[f"sg{k}"] for k in range(steps))
    return f"-(slope{left}) / bend{back}", -falls


def fit_log_strengths(results: DataFrame, max_iter: int = MAX_ITER) -> DataFrame:
    """``entity, theta`` from ``winner, loser, wins`` (wins of ``winner`` over ``loser``).

    Entities are strings; ``wins`` may be fractional weights, and one that stands in rows
    without wins alone is fitted too. ``theta`` is the natural log of the strength, the
    virtual opponent being 0.
    """
    entities, pairs = _numbered(results)
    start = entities.selectExpr("id", "won", "0D AS theta", "0D AS before")
    state, dot = _evaluated(start, pairs)
    steps, share = 0, 1.0
    for _ in range(max_iter):
        if dot["longest"] is None or dot["longest"] < TOLERANCE:
            return entities.join(state.select("id", "theta"), "id").select("entity", "theta")
        step, slope = _direction(steps, dot)
        kept = min(steps, MEMORY - 1)
        moved = state.selectExpr("id", "won", f"theta + {share!r}D * ({step}) AS theta", "slope AS before",
                                 f"{share!r}D * ({step}) AS s0",
                                 *[f"{v}{k} AS {v}{k + 1}" for k in range(kept) for v in "sy"])
        tried, found = _evaluated(moved, pairs)
        if found["loss"] <= dot["loss"] + 1e-4 * share * slope + ROUNDING * abs(dot["loss"]):
            state, dot, steps, share = tried, found, kept + 1, 1.0
        else:
            share /= 2  # the step passed the optimum
    raise NotConvergedError(f"no optimum after {max_iter} iterations")


def centered(thetas: DataFrame) -> DataFrame:
    """Shift ``theta`` so that it sums to zero (the strengths' product, or geometric mean, is 1)."""
    mean = thetas.agg(F.avg("theta")).collect()[0][0] or 0.0
    return thetas.withColumn("theta", F.col("theta") - F.lit(mean))
