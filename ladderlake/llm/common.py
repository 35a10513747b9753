"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's identity and content.

    Rows that repeat exactly share a key, and every operator decides by content, so they
    also share the decision: joins on this key need no unique or non-null id.
    """
    parts = []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def boxed(docs: DataFrame, **own: Column) -> DataFrame:
    """The rows as one column ``row`` beside an operator's own columns, so that no names can clash.

    ``select("row.*")`` gives the rows back.
    """
    return docs.select(F.struct("*").alias("row"), *[value.alias(name) for name, value in own.items()])


def uniform(key: Column, seed: int) -> Column:
    """A seeded pseudo-random long per key, uniform over 0 .. 2**62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 2)
