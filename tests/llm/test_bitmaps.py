"""Bit maps of keys: no repeated or listed key may be missed, and few others may pass."""

from __future__ import annotations

import numpy as np

from ladderlake.llm import bitmaps


def numbers(seed, n):
    return np.random.RandomState(seed).randint(0, 2**63, n).astype(np.uint64) * np.uint64(2)


def test_map_of_repeats_holds_keys_of_one_task_and_of_several(spark):
    once, twice = numbers(1, 20_000), np.append(numbers(2, 3_000), [np.uint64(0), np.uint64(2**64 - 1)])
    rows = spark.createDataFrame([(k,) for k in [*once.view(np.int64).tolist(), *twice.view(np.int64).tolist() * 2,
                                                 *[7 << 40] * 50]], "k long").repartition(5)
    keys_of = lambda batches: (b.column("k").to_numpy().view(np.uint64) for b in batches)
    for expected in (0, 100, 1 << 24):
        bits = bitmaps.of_repeats(rows, keys_of, expected).value
        assert bitmaps.hits(bits, twice).all() and bitmaps.hits(bits, np.array([7 << 40], np.uint64)).all()
        assert bitmaps.hits(bits, once).mean() < 3_100 / (8 * len(bits)) + 0.02


def test_map_of_keys(spark):
    keys, others = numbers(3, 5_000), numbers(4, 5_000)
    rows = spark.createDataFrame([(k,) for k in keys.view(np.int64).tolist()], "key long").repartition(3)
    bits = bitmaps.of_keys(rows).value
    assert bitmaps.hits(bits, bitmaps.mixed(keys)).all()
    assert bitmaps.hits(bits, bitmaps.mixed(others)).mean() < 0.01
    assert not bitmaps.hits(bitmaps.of_keys(rows.limit(0)).value, bitmaps.mixed(keys)).any()
