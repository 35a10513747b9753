"""Bit maps of 64-bit keys, to leave rows out before a shuffle.

A key's highest bits name its bit. A map says of every key in it that it is there, and of a few
others too, so what passes still needs its join. Maps have a bounded size, ``LARGEST`` bits, and
are broadcast; with many more keys than bits they let everything through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.wordhash import mixed

SMALLEST, LARGEST = 16, 29  # powers of two: 8 kB to 64 MB
#: A bucket of keys that are compared together stands for so many expected ones, as a power of two.
BUCKET = 19
#: A task passes its keys on after so many.
HELD = 1_000_000


def hits(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the map may hold."""
    slots = keys >> np.uint64(64 - (len(bits) * 8).bit_length() + 1)
    return (bits[(slots >> np.uint64(3)).view(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _marked(slots: np.ndarray, size: int) -> np.ndarray:
    held = np.zeros(size, bool)
    held[slots] = True
    return np.packbits(held, bitorder="little")


def _gathered(parts: DataFrame, power: int) -> Broadcast:
    """One map from the (part, bits) rows, which follow each other in the order of their parts."""
    bits = np.zeros(1 << power - 3, np.uint8)
    for row in parts.collect():
        bits[row.part * len(row.bits):(row.part + 1) * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return parts.sparkSession.sparkContext.broadcast(bits)


def of_repeats(rows: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
               expected: int) -> Broadcast:
    """The map of keys that ``keys_of`` yields at least twice over all batches of ``rows``.

    ``expected`` is about how many keys there are; it sets the sizes of the map and of the buckets.
    Keys travel as the 32 bits that follow their bucket's number, at most twice for each task.
    """
    power = min(max(expected.bit_length(), SMALLEST), LARGEST)
    top = min(max(expected.bit_length() - BUCKET, 1), power - 3)

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        short = np.sort(np.concatenate(found) >> np.uint64(32 - top))
        short = short[np.concatenate([[True, True], short[2:] != short[:-2]])[:len(short)]]
        parts, first = np.unique(short >> np.uint64(32), return_index=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(parts.view(np.int64)),
             pa.array([p.tobytes() for p in np.split(short.astype(np.uint32), first[1:])], pa.binary())],
            names=["part", "keys"])

    def send(batches):
        found, n = [], 0
        for keys in keys_of(batches):
            found.append(keys)
            n += len(keys)
            if n > HELD:
                yield packed(found)
                found, n = [], 0
        if n:
            yield packed(found)

    def repeated(group: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([np.frombuffer(k.as_py(), np.uint32) for k in group.column("keys")]))
        slots = keys[1:][keys[1:] == keys[:-1]] >> np.uint32(32 + top - power)
        return pa.table({"part": group.column("part")[:1], "bits": pa.array([_marked(slots, 1 << power - top).tobytes()])})

    return _gathered(rows.mapInArrow(send, "part long, keys binary").groupBy("part")
                     .applyInArrow(repeated, "part long, bits binary"), power)


def of_keys(keys: DataFrame, power: int = 24) -> Broadcast:
    """The map of the ``key`` column's values, spread by ``mixed``."""
    def mark(batches):
        held = np.zeros(1 << power, bool)
        for batch in batches:
            held[(mixed(batch.column("key").to_numpy().view(np.uint64)) >> np.uint64(64 - power)).view(np.int64)] = True
        words = np.packbits(held, bitorder="little").view(np.int64)
        at = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(words[at])], names=["word", "bits"])

    table = keys.mapInArrow(mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(1 << power - 6, np.int64)
    words[table["word"].to_numpy()] = table["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(words.view(np.uint8))
