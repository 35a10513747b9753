"""Hashes of the words of many texts at once, with numpy on Arrow buffers.

Words are runs of anything but ASCII white space, A-Z lower-cased. A word's hash is a
polynomial over its bytes modulo 2**64, taken as the difference of two running sums, so a
batch costs a few passes over its bytes whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)
SPACES = [9, 10, 11, 12, 13, 32]
#: Texts are taken together up to about so many bytes.
CHUNK = 500_000

def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole output."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


LETTERS = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
LETTERS[65:91] = LETTERS[97:123]
#: Kinds of bytes: words between white space, or words apart from punctuation.
WORDS = np.ones(256, np.uint8)
WORDS[SPACES] = 0
WORDS_AND_MARKS = WORDS.copy()
WORDS_AND_MARKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def chunks(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batch with their bytes and where each text starts in them."""
    column = batch.column(text).cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK, "right")) - 1)
        yield (batch.slice(start, end - start), data[offsets[start]:offsets[end]],
               offsets[start:end + 1] - offsets[start])
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                kinds: np.ndarray = WORDS) -> tuple[np.ndarray, ...]:
    """A hash per word, where each text's words start among them, and the words' bounds.

    ``kinds`` gives each byte's kind: 0 stands between words, and a change of kind ends one.
    """
    kind = kinds[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    begin, end = bounds[:-1], bounds[1:]
    words = kind[begin] != 0
    begin, end = begin[words], end[words]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * powers(BASE, len(data)), out=sums[1:])
    words = mixed((sums[end] - sums[begin]) * powers(INVERSE, len(data))[begin])
    return words, np.searchsorted(begin, offsets), begin, end


def shingles(words: np.ndarray, starts: np.ndarray, size: int) -> list[np.ndarray]:
    """The distinct hashes of ``size`` consecutive words of each text, sorted.

    A text with fewer words has all of them as its one shingle; one without words has none.
    """
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        total += words[i:i + len(total)] * np.uint64(pow(INVERSE, i + 1, 2**64))
    total = mixed(total)
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= size:
            found = np.sort(total[a:b - size + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif b > a:
            own = sum(int(w) * pow(BASE, i + b - a, 2**64) for i, w in enumerate(words[a:b])) % 2**64
            out.append(mixed(np.array([own], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
