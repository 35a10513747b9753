"""The prefix trie of conversations: which of them start alike, and what sharing the starts saves.

The trie is built by van Emde Boas recursion. A conversation of up to 2**k turns is cut at half
that depth, both halves are cut again, and so on. Each cut gives its upper half a name; a turn's
node is named by the upper halves that stand above it, one for each bit set in its depth, and the
turn itself. As no cut waits for another, all of them are made in one pass, and a conversation of
a million turns is named by twenty halves, not by a million steps in one task. Totals of the parts
that hang below a node are summed apart and grafted onto all nodes above them in one more pass.

Names are 128-bit hashes of roles, texts and depths. Defined results: a missing role or text is
empty; turns without a number come first; turns with the same number stand in the order of role
and text; conversations without turns belong to the root only; no conversations, no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.session import cut_lineage

NAME = ["name_a", "name_b"]
#: Ids of conversations that end alike are joined to texts of up to so many before they are hashed.
ENDS_TOGETHER = 4096


def numbered(turns: DataFrame, id_col: str = "conv_id", turn: str = "turn", role: str = "role",
             text: str = "text") -> DataFrame:
    """(conv_id, place, role, text): the turns of each conversation, numbered from 1.

    Turns are dealt by ranges of conversation and turn, so a very long conversation is numbered
    by many tasks: each counts its own part, and the parts' sizes give where each begins.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv_id"), F.col(turn).alias("turn"), empty(role).alias("role"), empty(text).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    dealt = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                        .select("conv_id", "role", "text", F.monotonically_increasing_id().alias("at")))
    part = F.shiftright("at", 33).alias("part")  # the task's number
    parts = dealt.groupBy("conv_id", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1))
    parts = parts.select("conv_id", "part", (F.coalesce(before, F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return (dealt.withColumn("part", part).join(parts, ["conv_id", "part"])
            .select("conv_id", (F.col("at") + F.col("shift")).alias("place"), "role", "text"))


def _cuts(below: bool) -> Column:
    """The cuts that have a row's ``place`` in their lower half, or else in their upper one.

    A cut is known by the bit of ``place`` that tells its halves apart and by the bits above. Those
    whose lower half begins beyond ``last`` are left out.
    """
    bit = "(place >> j) & 1"
    held = f"{bit} = 1" if below else f"{bit} = 0 AND (((place >> j) | 1L) << j) <= last"
    return F.expr(f"transform(filter(sequence(0, CAST(floor(log2(last + 1)) AS INT)), j -> {held}), "
                  "j -> named_struct('level', j, 'block', place >> (j + 1)))")


def before(rows: DataFrame, values: list[str], total: str) -> DataFrame:
    """(conv_id, place, *values): what the earlier rows of the same conversation add up to.

    ``rows`` have ``conv_id``, ``place`` from 0 and the greatest place ``last``; ``total`` names the
    aggregate function. Rows before which nothing stands are left out.
    """
    key = ["conv_id", "cut.level", "cut.block"]
    upper = (rows.select("conv_id", F.explode(_cuts(below=False)).alias("cut"), *values)
             .groupBy(*key).agg(*[F.expr(f"{total}({v})").alias(v) for v in values]))
    lower = rows.select("conv_id", "place", F.explode(_cuts(below=True)).alias("cut")).select(*key, "place")
    return (lower.join(upper, ["conv_id", "level", "block"]).groupBy("conv_id", "place")
            .agg(*[F.expr(f"{total}({v})").alias(v) for v in values]))


def _end_digests(ends: DataFrame) -> DataFrame:
    """(*NAME, ends_sha256) of the (*NAME, conv_id) rows: a digest of each node's ids in order.

    Ids are joined in parts of bounded size first; a task then hashes part after part.
    """
    together = F.floor(F.col("conv_id") / ENDS_TOGETHER).alias("together")
    parts = (ends.groupBy(*NAME, together)
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
             .repartition(*NAME).sortWithinPartitions(*NAME, "together"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*NAME, "ids"))):
                if (a, b) == node:
                    sha.update(b",")
                else:
                    done += [(*node, sha.hexdigest())] if node else []
                    node, sha = (a, b), hashlib.sha256()
                sha.update(ids.encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, sha.hexdigest())])

    return parts.mapInArrow(digest, "name_a long, name_b long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                      names=[*NAME, "ends_sha256"])


def prefix_trie(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per distinct start of the conversations, from the root (depth 0) on.

    ``turns`` are (conv_id, place, role, text) rows as ``numbered`` gives them; ``ids`` holds every
    conversation's ``conv_id``, those without turns included. A node is known by the smallest
    conversation that starts with it, ``conv_id``, and its ``depth``. ``parent_conv_id`` is that of the
    node above; ``n_convs`` counts conversations that start so, ``n_children`` the nodes right
    below and ``n_leaves`` the childless ones in the subtree. ``saved_tokens`` adds up, over the subtree, the
    code points of last texts that need not be stored again. ``ends_sha256`` is a digest of the
    ids, ascending and joined by commas, of the conversations that end at the node.
    """
    mark = lambda seed: F.xxhash64(F.lit(seed), "role", "text", "place")
    turns = turns.select("conv_id", "place", mark("a").alias("name_a"), mark("b").alias("name_b"),
                         F.length("text").cast("long").alias("size"))
    lengths = turns.groupBy("conv_id").agg(F.max("place").alias("last"))
    ids = ids.select("conv_id").distinct().join(lengths, "conv_id", "left").select(
        "conv_id", F.coalesce("last", F.lit(0)).cast("long").alias("last"))
    nothing = F.lit(0).cast("long")
    roots = ids.select("conv_id", "last", nothing.alias("place"), *[nothing.alias(c) for c in (*NAME, "size")])
    rows = cut_lineage(turns.join(ids, "conv_id").select(*roots.columns).union(roots))

    above = before(rows, NAME, "bit_xor").select("conv_id", "place", *[F.col(c).alias(f"up_{c}") for c in NAME])
    starts = cut_lineage(rows.join(above, ["conv_id", "place"], "left").select(
        "conv_id", "place", "last", "size", "up_name_a", "up_name_b",
        *[F.col(c).bitwiseXOR(F.coalesce(f"up_{c}", F.lit(0))).alias(c) for c in NAME]))

    nodes = starts.groupBy(*NAME).agg(
        F.min(F.struct("conv_id", "last")).alias("first"), F.count("*").alias("n_convs"),
        *[F.max(c).alias(c) for c in ("place", "size", "up_name_a", "up_name_b")])
    children = nodes.groupBy(F.col("up_name_a").alias("name_a"), F.col("up_name_b").alias("name_b")).agg(
        F.count("*").alias("n_children"))
    nodes = cut_lineage(nodes.join(children, NAME, "left").select(
        *NAME, "up_name_a", "up_name_b", "first.*", "place", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved")))

    # The nodes of one smallest conversation hang together as a path down to its end. What a path
    # saves is grafted onto every node that its conversation passes, less the path's part above.
    paths = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"),
                                         F.count_if(F.col("n_children") == 0).alias("leaves"))
    grafted = starts.join(paths, "conv_id").groupBy(*NAME).agg(
        F.sum("saved").alias("grafted"), F.sum("leaves").alias("n_leaves"))
    passed = (before(nodes.select("conv_id", "place", "last", "saved"), ["saved"], "sum")
              .withColumnRenamed("saved", "passed"))
    parents = nodes.select(F.col("name_a").alias("up_name_a"), F.col("name_b").alias("up_name_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    ends = _end_digests(starts.where("place = last").select(*NAME, "conv_id"))
    return (nodes.join(grafted, NAME).join(passed, ["conv_id", "place"], "left").join(ends, NAME, "left")
            .join(parents, ["up_name_a", "up_name_b"], "left").select(
                "conv_id", F.col("place").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                (F.col("grafted") - F.coalesce("passed", F.lit(0))).alias("saved_tokens"),
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
