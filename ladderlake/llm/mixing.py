"""Mixing overlapping sources to target weights by min-cost flow.

Documents are summed by membership pattern (the set of sources that hold them). A small
flow network routes words from patterns to source quotas; each further repetition of a
pattern's words costs more, so data repeats only where a quota can't be met otherwise.
The flow of a pattern becomes a number of whole copies of all its documents plus one more
copy of a seeded selection.

The selection is a threshold on a seeded hash per pattern. It comes from a histogram, then
from the rows of one histogram bucket, so no task sorts a whole pattern, and the few
thresholds join the documents without shuffling a text.

Defined results: documents without sources form the pattern of the empty set and get no
words; exact repeats of a row are taken or left together; a quota of an empty source is 0;
an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ladderlake.llm.common import WORD, boxed, row_key, uniform
from ladderlake.session import cut_lineage

BUCKETS = 4096
BUCKET_WIDTH = 2**62 // BUCKETS


def source_targets(sizes: dict[str | None, int], weights: list[int], budget: Fraction,
                   most: int) -> dict[str | None, float]:
    """Words per source: ``budget`` times all words, shared by weight, no source above
    ``most`` times its size.

    Sources in code point order, null last, take the weights in turn. What a capped source
    can't use is shared among the others by weight until none is above its cap.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    rest, left, targets = set(order), Fraction(sum(sizes.values())) * budget, {}
    while rest:
        total = sum(weight[s] for s in rest)
        share = {s: left * weight[s] / total for s in rest}
        over = {s for s in rest if share[s] > most * sizes[s]}
        for s in over or rest:
            targets[s] = Fraction(most * sizes[s]) if over else share[s]
        left -= sum(targets[s] for s in over)
        rest = rest - over if over else set()
    return {s: float(targets[s]) for s in order}


@dataclass
class _Edge:
    to: int
    room: int
    cost: int
    back: int


def route(capacity: list[int], members: list[list[int]], quotas: list[int],
          most: int) -> list[int]:
    """Words taken from each pattern by a cheapest flow that meets as much of the quotas as
    can be met.

    The k-th repetition of a pattern's words costs k * k, which is convex, so earlier
    repetitions fill up first. Shortest augmenting paths with node potentials.
    """
    n, m = len(capacity), len(quotas)
    start, end = n + m, n + m + 1
    graph: list[list[_Edge]] = [[] for _ in range(n + m + 2)]

    def link(a: int, b: int, room: int, cost: int) -> None:
        graph[a].append(_Edge(b, room, cost, len(graph[b])))
        graph[b].append(_Edge(a, 0, -cost, len(graph[a]) - 1))

    for p in range(n):
        for k in range(most):
            link(start, p, capacity[p], k * k)
        for s in members[p]:
            link(p, n + s, capacity[p] * most, 0)
    for s in range(m):
        link(n + s, end, quotas[s], 0)

    height = [0] * len(graph)
    while True:
        far, via, queue = {start: 0}, {}, [(0, start)]
        while queue:
            d, a = heapq.heappop(queue)
            if d > far[a]:
                continue
            for i, e in enumerate(graph[a]):
                if e.room > 0 and (x := d + e.cost + height[a] - height[e.to]) < far.get(e.to, 1 << 62):
                    far[e.to], via[e.to] = x, (a, i)
                    heapq.heappush(queue, (x, e.to))
        if end not in far:
            break
        height = [h + far.get(v, far[end]) for v, h in enumerate(height)]
        path, v = [], end
        while v != start:
            a, i = via[v]
            path.append(graph[a][i])
            v = a
        room = min(e.room for e in path)
        for e in path:
            e.room -= room
            graph[e.to][e.back].room += room
    taken = [0] * n
    for e in graph[start]:
        taken[e.to] += capacity[e.to] - e.room
    return taken


def plan_mix(ledger: DataFrame, quotas: dict[str | None, float], most: int) -> DataFrame:
    """(pattern, copies, below, filler) for a ledger of (pattern, pick, size) rows.

    A document is taken ``copies`` times, and once more if its ``pick`` is under ``below``
    or equals ``filler``. The filler is the one document that best closes the gap which
    whole documents leave to the quota.
    """
    spark = ledger.sparkSession
    histogram = cut_lineage(ledger.groupBy(
        "pattern", F.floor(F.col("pick") / BUCKET_WIDTH).alias("bucket"))
        .agg(F.sum("size").alias("size")))
    patterns = histogram.groupBy("pattern").agg(F.sum("size").alias("size")).collect()
    patterns.sort(key=lambda r: [(s is None, s or "") for s in r["pattern"]])
    names = list(quotas)
    taken = route([r["size"] for r in patterns],
                  [[names.index(s) for s in dict.fromkeys(r["pattern"]) if s in quotas]
                   for r in patterns], [round(quotas[s]) for s in names], most)
    plan = [(r["pattern"], *(divmod(t, r["size"]) if r["size"] else (0, 0)))
            for r, t in zip(patterns, taken, strict=True)]
    schema = T.StructType([T.StructField("pattern", T.ArrayType(T.StringType())),
                           T.StructField("copies", T.LongType()),
                           T.StructField("rest", T.LongType())])
    plan = F.broadcast(spark.createDataFrame(plan, schema))  # one row per pattern

    by_bucket = Window.partitionBy("pattern").orderBy("bucket")
    edge = (histogram.withColumn("upto", F.sum("size").over(by_bucket)).join(plan, "pattern")
            .where(F.col("upto") > F.col("rest"))
            .groupBy("pattern").agg(F.min(F.struct("bucket", (F.col("upto") - F.col("size")).alias("before"), "rest")).alias("e"))
            .select("pattern", "e.*"))
    in_bucket = Window.partitionBy("pattern").orderBy("pick")
    near = (ledger.join(F.broadcast(edge), "pattern")
            .where(F.floor(F.col("pick") / BUCKET_WIDTH) == F.col("bucket"))
            .withColumn("upto", F.col("before") + F.sum("size").over(in_bucket)))
    fits = F.col("upto") <= F.col("rest")
    cut = cut_lineage(near.groupBy("pattern").agg(
        F.min(F.when(~fits, F.col("pick"))).alias("below"),
        (F.first("rest") - F.coalesce(F.max(F.when(fits, F.col("upto"))), F.first("before"))).alias("gap")))
    filler = (ledger.join(F.broadcast(cut), "pattern").where(F.col("pick") >= F.col("below"))
              .groupBy("pattern", "pick").agg(F.sum("size").alias("size"), F.first("gap").alias("gap"))
              .where(F.abs(F.col("size") - F.col("gap")) < F.col("gap"))
              .groupBy("pattern").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "pick")).alias("f"))
              .select("pattern", F.col("f.pick").alias("filler")))
    return cut_lineage(plan.join(cut, "pattern", "left").join(filler, "pattern", "left")
                       .select("pattern", "copies", F.coalesce("below", F.lit(0)).alias("below"),
                               F.coalesce("filler", F.lit(-1)).alias("filler")))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``copies``, how often the mix takes a row, to rows with (pattern, pick)."""
    more = (F.col("pick") < F.col("below")) | (F.col("pick") == F.col("filler"))
    return (docs.join(F.broadcast(plan), "pattern")  # one row per pattern
            .withColumn("copies", F.col("copies") + more.cast("long"))
            .drop("below", "filler"))


def source_sizes(ledger: DataFrame) -> dict[str | None, int]:
    """Words per source; a document counts for each source that holds it."""
    rows = (ledger.groupBy("pattern").agg(F.sum("size").alias("size"))
            .select(F.explode("pattern").alias("source"), "size")
            .groupBy("source").agg(F.sum("size").alias("size")).collect())
    return {r["source"]: r["size"] for r in rows}


def mix(docs: DataFrame, weights: list[int], budget: Fraction, most: int, seed: int = 17,
        text: str = "text", source: str = "source") -> DataFrame:
    """The documents of the mix, each row repeated as often as the mix takes it.

    ``source`` names a document's source, or is an array of all sources that hold it. A document
    without any source is never taken.
    """
    keyed = _keyed(docs, text, source, seed)
    ledger = cut_lineage(keyed.select("pattern", "pick", "size"))
    quotas = source_targets(source_sizes(ledger), weights, budget, most)
    taken = with_copies(keyed, plan_mix(ledger, quotas, most)).where("copies > 0")
    copies = F.least("copies", F.lit(most)).cast("int")  # documents without words may come out at one more
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def _keyed(docs: DataFrame, text: str, source: str, seed: int) -> DataFrame:
    several = isinstance(docs.schema[source].dataType, T.ArrayType)
    none = F.array().cast("array<string>")
    return boxed(docs, pattern=F.array_sort(F.array_distinct(F.coalesce(source, none))) if several else F.array(source),
                 pick=uniform(row_key(*docs.columns), seed),
                 size=F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long"))
