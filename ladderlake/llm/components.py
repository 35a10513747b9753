"""Connected components by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.session import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of the (a, b) edges; connected nodes share a label.

    In each round a node joins whichever of itself and its neighbours comes first, follows that
    one's own choice, and the edges between joined nodes vanish. The first order is that of the nodes, which joins the
    edges around a smallest node at once; later orders are drawn anew, which makes long chains
    shrink by a constant factor. Rounds are written to the shared folder and read again.
    """
    kept = lambda df: stored(df, "components")
    left = kept(edges.where("a != b").select("a", "b").union(edges.where("a != b").select("b", "a")).distinct())
    labels = left.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    seed = 0  # as text, it leaves the generated code of all rounds the same
    while not left.isEmpty():
        place = lambda c: F.xxhash64(c, F.lit(str(seed))) if seed else F.col(c)
        order = lambda c: F.struct(place(c).alias("place"), F.col(c).alias("node"))
        joins = (left.groupBy("a").agg(F.min(order("b")).alias("first"))
                 .select("a", F.least(F.col("first"), order("a"))["node"].alias("into")))
        onward = joins.select(F.col("a").alias("into"), F.col("into").alias("next"))
        joins = kept(joins.join(onward, "into").select("a", F.col("next").alias("into")))
        to = lambda c: joins.select(F.col("a").alias(c), F.col("into").alias(f"{c}_into"))
        labels = (labels.join(to("label"), "label", "left")
                  .select("node", F.coalesce("label_into", "label").alias("label")))
        left = kept(left.join(to("a"), "a").join(to("b"), "b")
                    .select(F.col("a_into").alias("a"), F.col("b_into").alias("b"))
                    .where("a != b").distinct())
        seed += 1
    return kept(labels)
