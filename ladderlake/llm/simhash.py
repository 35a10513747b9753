"""SimHash near-duplicates: 64-bit fingerprints, linked where few of their bits differ.

Fingerprints are compared bit-sliced. The candidates of a query stand in planes, one for each bit
position, 64 candidates to a machine word. Differences are added up plane by plane in
carry-save counters, so one operation counts for 64 distances, and a word is left as soon as all of
its candidates are beyond the radius.

Which fingerprints are compared follows from the pigeonhole principle: if at most ``radius`` bits differ
and the bits are cut into more blocks than that, some blocks are equal. Fingerprints that share
such blocks form a cell. The number of blocks is chosen for the number of fingerprints, so
cells stay small whatever the size of the corpus; any number finds all links. Equal
fingerprints are compared once. A cell of very many fingerprints is dealt into parts, and every two
parts are compared in a task of their own. Tasks return who hangs together, not pairs.

Defined results: a text without words has the fingerprint 0, linked like any other; repeated rows
and ids are linked by their fingerprints; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.components import components
from ladderlake.session import cut_lineage

BITS = 64
SEED = 42
#: Hashes whose bits are counted at once.
COUNTED = 1 << 16
#: Fingerprints that a part of a cell holds on average, at most.
PART = 1 << 14
#: Rows after which a task compares the cells it has read; (query, word) pairs compared at once.
ROWS, TILE = 1 << 16, 1 << 17
#: A row that is shuffled costs about as much as so many comparisons.
ROW_COST = 500
#: The order in which planes are compared: equal blocks of bits shall not come first.
PLANES = [i * 25 % BITS for i in range(BITS)]


def fingerprint(text: str | None, words: int = 4) -> int:
    """The SimHash of a text's shingles: each bit is the majority of the shingles' hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased; repeated shingles count each
    time. A text with fewer words has all of them as its one shingle.
    """
    own = (text or "").encode().lower().split()
    if not own:
        return 0
    joined = b" ".join(own)
    ends = np.cumsum([len(w) + 1 for w in own]) - 1
    last = ends[min(words, len(own)) - 1:].tolist()
    begin = [0, *(ends[:len(last) - 1] + 1).tolist()]
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(last), COUNTED):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in
                           zip(begin[at:at + COUNTED], last[at:at + COUNTED])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 4) -> DataFrame:
    """(id, fingerprint) per document; the fingerprint's bits are those of a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))],
                                             names=["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, fingerprint long")


def block_count(prints: int, radius: int) -> int:
    """Into how many blocks to cut the bits so that finding all links costs least."""
    def cost(blocks: int) -> float:
        cells = 2.0 ** (BITS * (blocks - radius) / blocks)
        return comb(blocks, radius) * (ROW_COST + prints / cells)
    return min(range(radius + 1, min(2 * radius + 2, BITS) + 1), key=cost)


def _cell_keys(blocks: int, radius: int) -> Column:
    """The cells of a fingerprint: one for each choice of blocks that may be equal."""
    bounds = [BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for n, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum(2 ** bounds[b + 1] - 2 ** bounds[b] for b in chosen)
        signed = mask - 2 ** BITS if mask >> (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(signed).cast("long"))))
    return F.array(*keys)


def _beyond(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Where the number in the bit-sliced counters exceeds the radius."""
    more, equal = over, ~over
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            more, equal = more | (equal & counters[k]), equal & ~counters[k]
    return more


def near_words(planes: np.ndarray, there: np.ndarray, prints: np.ndarray, query: np.ndarray, word: np.ndarray,
               radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The (query, word) pairs that hold near candidates, and those candidates' bits.

    ``planes[b]`` holds bit b of 64 candidates in each word; ``there`` tells which of them exist.
    """
    def difference(b):
        return planes[b][word] ^ -(prints[query] >> np.uint64(b) & np.uint64(1))

    counters = [np.zeros(len(query), np.uint64) for _ in range(max(radius.bit_length(), 1))]
    over = np.zeros(len(query), np.uint64)
    for step in range(0, BITS, 2):
        x, y = difference(PLANES[step]), difference(PLANES[step + 1])
        ones = counters[0]
        either = ones ^ x
        counters[0], carry = either ^ y, (ones & x) | (either & y)
        for k in range(1, len(counters)):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if step % 8 == 6:
            near = there[word] & ~_beyond(counters, over, radius)
            left = near != 0
            if not left.all():
                query, word, over, near = query[left], word[left], over[left], near[left]
                counters = [c[left] for c in counters]
            if not len(query):
                break
    return query, word, near


def joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The labels once each ``a[i]`` and ``b[i]`` share theirs; a label is the smallest member's place."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def groups_in_cells(cells: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the place of the first that it hangs together with in its cell.

    ``cells`` are sorted. Candidates of different cells never share a word.
    """
    labels = np.arange(len(cells))
    start = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    size = np.diff(np.append(start, len(cells)))
    words = -(-size // BITS)
    first_word = np.cumsum(words) - words
    slot = np.repeat(first_word * BITS - start, size) + labels
    at = np.full(words.sum() * BITS, -1)
    at[slot] = labels
    bits = np.zeros(len(at), np.uint64)
    bits[slot] = prints
    pack = lambda flags: np.packbits(flags, bitorder="little").view("<u8")
    planes = np.stack([pack((bits >> np.uint64(b) & np.uint64(1)).astype(np.uint8)) for b in range(BITS)])
    there = pack(at >= 0)
    own = slot // BITS
    ahead = np.repeat(first_word + words, size) - own  # a query meets its own word and later ones
    ahead[np.repeat(size, size) == 1] = 0
    total = np.concatenate([[0], np.cumsum(ahead)])
    low = 0
    while low < len(cells):
        high = max(low + 1, int(np.searchsorted(total, total[low] + TILE, "right")) - 1)
        n = ahead[low:high]
        query = np.repeat(np.arange(low, high), n)
        word = own[query] + np.arange(len(query)) - np.repeat(np.cumsum(n) - n, n)
        query, word, near = near_words(planes, there, prints, query, word, radius)
        if len(query):
            pair, place = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            labels = joined(labels, query[pair], at[word[pair] * BITS + place])
        low = high
    return labels


def links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """(a, b) rows that connect distinct fingerprints wherever at most ``radius`` bits differ.

    Not every near pair has a row of its own, but all of them are connected.
    """
    distinct = cut_lineage(prints.select("fingerprint").distinct())
    keyed = distinct.select("fingerprint", F.explode(
        _cell_keys(block_count(distinct.count(), radius), radius)).alias("cell"))
    large = (keyed.groupBy("cell").count().where(F.col("count") > PART)
             .select("cell", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    # With parts, each fingerprint goes to every pair of parts that holds its own.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.transform(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != own),
                        lambda p: F.xxhash64("cell", F.least(p, own), F.greatest(p, own)))
    dealt = (keyed.join(large, "cell", "left")
             .select("fingerprint", F.explode(F.when(F.col("parts").isNull(), F.array("cell")).otherwise(pairs))
                     .alias("cell"))
             .repartition("cell").sortWithinPartitions("cell"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros((2, 0), np.int64)]

        def found(rows):
            own = rows[1].view(np.uint64)
            first = groups_in_cells(rows[0], own, radius) if rows.shape[1] else np.zeros(0, np.int64)
            linked = first != np.arange(len(first))
            return pa.RecordBatch.from_arrays([pa.array(rows[1][first[linked]]), pa.array(rows[1][linked])],
                                              names=["a", "b"])

        for batch in batches:
            held.append(np.stack([batch.column(c).to_numpy() for c in ("cell", "fingerprint")]))
            if sum(h.shape[1] for h in held) >= ROWS:
                rows = np.concatenate(held, axis=1)
                whole = int(np.searchsorted(rows[0], rows[0, -1]))  # the last cell may go on
                held = [rows[:, whole:]]
                yield found(rows[:, :whole])
        yield found(np.concatenate(held, axis=1))

    return dealt.select("cell", "fingerprint").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 4,
                    radius: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) per document.

    Documents link where their fingerprints differ in at most ``radius`` bits; ``component_id`` is the
    smallest id that can be reached over links, the document's own included.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text, words))
    labels = components(links(prints, radius)).withColumnRenamed("node", "fingerprint")
    firsts = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
                         .join(labels, "fingerprint", "left")
                         .withColumn("label", F.coalesce("label", "fingerprint")))
    groups = firsts.groupBy("label").agg(F.min("first").alias("component_id"))
    return (prints.join(firsts.join(groups, "label").select("fingerprint", "component_id"), "fingerprint")
            .select("id", "fingerprint", "component_id"))
