"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated so that the signs of their coordinates keep as much of them as possible,
and the signs are the code. Codes are cut into bytes, each with an index of its own: codes
within a Hamming radius r of a query agree with it up to r / 8 bits in at least one byte, so
probing every byte index that far finds them all. What is within the radius is ranked by the
exact inner product.

The rotation and the radius come from a sample of at most ``SAMPLE`` vectors; every vector is
indexed. Parts of the vectors meet blocks of the queries, each in a task of fixed size, and
the best of every part are merged. An extra coordinate makes the largest inner product the
smallest angle for vectors of any length.

Defined results: vectors that are null, zero, or hold null or non-finite numbers, and rows
without id take no part; ties go to the smaller id; with fewer candidates than asked for,
all are returned; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SAMPLE = 8_000
BITS = 64
PART, BLOCK = 20_000, 4_000
_ones = np.array([bin(v).count("1") for v in range(256)], np.uint8)


def learn_rotation(x: np.ndarray, steps: int = 30) -> np.ndarray:
    """Projects onto the main axes, then alternates between signs and the best rotation to them."""
    rng = np.random.RandomState(5)
    axes = np.linalg.svd(x, full_matrices=False)[2][:BITS].T
    if axes.shape[1] < BITS:
        axes = np.concatenate([axes, rng.normal(size=(x.shape[1], BITS - axes.shape[1]))], axis=1)
    y = x @ axes
    turn = np.linalg.qr(rng.normal(size=(BITS, BITS)))[0]
    for _ in range(steps):
        u, _, v = np.linalg.svd(y.T @ np.where(y @ turn >= 0, 1.0, -1.0))
        turn = u @ v
    return axes @ turn


def lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """One more coordinate that gives all vectors the same length."""
    return np.column_stack([x, np.sqrt(np.maximum(longest**2 - (x * x).sum(1), 0))])


def codes(x: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits(x @ rotation >= 0, axis=1)


def needed_radius(x: np.ndarray, longest: float, rotation: np.ndarray, k: int) -> int:
    """The radius that holds 99% of the sample's own nearest neighbours.

    Neighbours in a sample are farther away than those in all data, so this errs upwards.
    """
    some = x[:500]
    nearest = np.argsort(-(some @ x.T), axis=1)[:, 1:k + 1]
    own, found = codes(np.column_stack([some, np.zeros(len(some))]), rotation), codes(lifted(x, longest), rotation)
    far = _ones[own[:, None] ^ found[nearest]].sum(2)
    return int(np.percentile(far, 99)) if far.size else BITS


def search(queries: np.ndarray, own: np.ndarray, found: np.ndarray, k: int, radius: int,
           vectors: np.ndarray):
    """For each query, the candidates within the radius and their inner products; the radius
    grows where it holds fewer than k + 1."""
    order = [np.argsort(found[:, j], kind="stable") for j in range(found.shape[1])]
    starts = [np.searchsorted(found[o, j], np.arange(257)) for j, o in enumerate(order)]
    near = {}
    for i, code in enumerate(own):
        reach = radius
        while True:
            hit = np.zeros(len(found), bool)
            for j, value in enumerate(code.tolist()):
                if (probe := (j, value, reach // 8)) not in near:
                    close = np.flatnonzero(_ones[np.arange(256) ^ value] <= reach // 8)
                    near[probe] = np.concatenate([order[j][starts[j][v]:starts[j][v + 1]] for v in close])
                hit[near[probe]] = True
            some = np.flatnonzero(hit)
            some = some[_ones[found[some] ^ code].sum(1) <= reach]
            if len(some) > k or reach >= BITS:
                break
            reach += 8
        yield some, vectors[some] @ queries[i]


def nearest(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the k nearest of each row for which ``is_query`` holds."""
    usable = (f"`{id_col}` IS NOT NULL AND size(v) > 0 AND exists(v, x -> x != 0)"
              " AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = (vectors.withColumn("v", F.col(vector).cast("array<double>")).where(usable)
            .select(F.col(id_col).cast("long").alias("id"), "v", F.expr(is_query).alias("asks")))
    size = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("q"), F.max(F.sqrt(F.aggregate(
        "v", F.lit(0.0), lambda a, x: a + x * x))).alias("longest")).first()
    none = vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    if not size["q"]:
        return none
    sample = np.array([r["v"] for r in rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").collect()])
    rotation = learn_rotation(lifted(sample, size["longest"]))
    shared = vectors.sparkSession.sparkContext.broadcast(
        (rotation, needed_radius(sample, size["longest"], rotation, k), size["longest"]))
    parts, blocks = -(-size["n"] // PART), -(-size["q"] // BLOCK)

    place = lambda n: F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n)).alias
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias
    candidates = rows.select("id", "v", place(parts)("part"), every(blocks)("block"))
    queries = rows.where("asks").select("id", "v", place(blocks)("block"), every(parts)("part"))

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table["v"].combine_chunks()
        return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if len(left) and len(right):
            rotation, radius, longest = shared.value
            x, q = matrix(left), matrix(right)
            ids, asking = left["id"].to_numpy(), right["id"].to_numpy()
            own = codes(np.column_stack([q, np.zeros(len(q))]), rotation)
            for me, (some, scores) in zip(asking, search(q, own, codes(lifted(x, longest), rotation), k, radius, x)):
                other = ids[some] != me
                some, scores = some[other], scores[other]
                best = np.lexsort((ids[some], -scores))[:k]
                out["query_id"].append(np.full(len(best), me))
                out["id"].append(ids[some][best])
                out["score"].append(scores[best])
        kinds = {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        return pa.table({c: pa.array(np.concatenate(v) if v else [], kinds[c]) for c, v in out.items()})

    met = candidates.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInArrow(
        meet, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
