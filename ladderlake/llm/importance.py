"""Quality selection by importance resampling.

Two generative models over hashed word n-grams (single words and pairs) are compared: one of
target text, one of the raw corpus. A document's weight is how much likelier the target model
makes it. Adding Gumbel noise to the log weights and keeping the largest k samples k documents
without replacement in proportion to their weights. k is the number of documents whose weight
is above the cut that separates labelled good and bad documents best.

The raw model counts every document; the target model and the cut come from at most
``MOST_LABELS`` labelled documents, which are broadcast: one half of them teaches the model,
the other half, new to it, sets the cut. Counts are arrays of a fixed size.

Defined results: a null or empty text has weight 0; repeated rows get equal noise and share
their fate; without labels of both kinds everything is kept; an empty table stays empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.common import boxed, row_key, uniform
from ladderlake.llm.wordhash import WORDS_AND_MARKS, chunks, mixed, word_hashes
from ladderlake.session import cut_lineage

SLOT_BITS = 13
SLOTS = 1 << SLOT_BITS
MOST_LABELS = 20_000
FINE = 1_000_000


def _features(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all single words and pairs, and the document each belongs to."""
    words, starts, *_ = word_hashes(data, offsets, WORDS_AND_MARKS)
    owner = np.repeat(np.arange(len(part)), np.diff(starts))
    same = owner[1:] == owner[:-1]
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])[same]
    slots = np.concatenate([words, pairs]) >> np.uint64(64 - SLOT_BITS)
    return slots.astype(np.int64), np.concatenate([owner, owner[1:][same]])


def weigh(docs: DataFrame, labels: DataFrame, id_col: str, text: str) -> DataFrame:
    """(row_key, id, good, teaches, weight): log weights; labels are (id_col, good) rows."""
    known = (labels.where(F.col(id_col).isNotNull() & F.col("good").isNotNull())
             .groupBy(id_col).agg(F.min("good").alias("good"))
             .orderBy(F.xxhash64(id_col), id_col).limit(MOST_LABELS)
             .withColumn("teaches", F.xxhash64(id_col, F.lit(1)) % 2 == 0))
    texts = docs.select(row_key(id_col, text).alias("row_key"), id_col, F.col(text).alias("text")).join(
        F.broadcast(cut_lineage(known)), id_col, "left")  # MOST_LABELS rows at most

    def count(batches):
        raw, target = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                slots, owner = _features(part, data, offsets)
                good = np.array(part.column("target").to_pylist(), bool)
                raw += np.bincount(slots, minlength=SLOTS)
                target += np.bincount(slots[good[owner]], minlength=SLOTS)
        held = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(raw[held]), pa.array(target[held])],
                                         names=["slot", "raw", "target"])

    table = (texts.select("text", F.coalesce(F.expr("good AND teaches"), F.lit(False)).alias("target")).mapInArrow(count, "slot long, raw long, target long")
             .groupBy("slot").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    raw, target = np.ones(SLOTS), np.ones(SLOTS)  # SLOTS rows, whatever the corpus
    raw[table["slot"].to_numpy()] += table["raw"].to_numpy()
    target[table["slot"].to_numpy()] += table["target"].to_numpy()
    ratio = docs.sparkSession.sparkContext.broadcast(np.log(target / target.sum()) - np.log(raw / raw.sum()))

    def score(batches):
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                slots, owner = _features(part, data, offsets)
                weights = np.bincount(owner, ratio.value[slots], minlength=len(part)).astype(float)  # whole numbers if all are empty
                yield pa.RecordBatch.from_arrays(
                    [part.column("row_key"), part.column(id_col), part.column("good"), part.column("teaches"), pa.array(weights)],
                    names=["row_key", "id", "good", "teaches", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return cut_lineage(texts.mapInArrow(score, f"row_key long, id {kind}, good boolean, teaches boolean, weight double"))


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The cut with the fewest errors, each kind in proportion to its number; the middle of the
    gap it falls in."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    errors = np.concatenate([[0], np.cumsum(good)]) / good.sum() + (
        (~good).sum() - np.concatenate([[0], np.cumsum(~good)])) / (~good).sum()
    errors[1:-1][weights[1:] == weights[:-1]] = np.inf
    at = int(np.argmin(errors))
    return float(weights[0] - 1 if at == 0 else weights[-1] + 1 if at == len(weights)
                 else (weights[at - 1] + weights[at]) / 2)


def select(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
           seed: int = 23) -> DataFrame:
    """(row_key, id, weight, noisy, kept) per document."""
    weighed = weigh(docs, labels, id_col, text)
    sample = weighed.where("NOT teaches").select("good", "weight").limit(MOST_LABELS).toArrow()
    cut = best_cut(sample["weight"].to_numpy(), sample["good"].to_numpy().astype(bool))
    unit = (uniform(F.col("row_key"), seed) + F.lit(0.5)) / F.lit(float(2**62))
    noisy = weighed.withColumn("noisy", F.col("weight") - F.log(-F.log(F.least(unit, F.lit(1 - 1e-15)))))
    k = weighed.where(F.col("weight") > cut).count()
    return noisy.withColumn("kept", F.col("noisy") >= kth_largest(noisy, "noisy", k)).drop("good", "teaches")


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """A bound that the k largest values reach; ties within a millionth stay together.

    Counts per whole number first, then per millionth within the one that holds the bound.
    """
    if k == 0:
        return float("inf")
    bound = -float("inf")
    for scale in (1, FINE):
        slot = F.floor(F.col(column) * scale)
        inside = values if scale == 1 else values.where(F.floor(F.col(column)) == bound)
        counts = inside.groupBy(slot.alias("slot")).count().orderBy(F.desc("slot")).toLocalIterator()
        for row in counts:
            bound = row["slot"] / scale
            if k <= row["count"]:
                break
            k -= row["count"]
    return bound


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that the sample holds, with their columns."""
    kept = select(docs, labels, id_col, text).where("kept").select("row_key").distinct()
    return boxed(docs, row_key=row_key(id_col, text)).join(kept, "row_key", "left_semi").select("row.*")
