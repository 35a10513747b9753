"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A text's
likelihood is the sum over all ways to cut its words into pieces, which a forward pass over
the positions of a word adds up; all distinct words of a chunk of texts go through it
together. Piece probabilities come from counts of every place in the training texts where a
piece fits, over all training documents.

Words may be of any length, such as whole sentences of scripts without white space. The forward
pass keeps only as many positions as the longest piece has, and scales them up as it goes, so no
product underflows.

Defined results: a null text, or one without a letter, is ``und`` with score 0; equal scores
go to the first language by code point; without training texts everything is ``und``.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.wordhash import (BASE, INVERSE, LETTERS, WORDS, chunks, powers, word_hashes)

#: The weight of an empty word: close to the largest float, as products only shrink.
START = 2.0**1000
#: From this position on, the sums are scaled up again every few positions.
SCALED_FROM, SCALED_EVERY = 24, 8
#: With no more words than this, pieces of all lengths are looked up together.
FEW = 500
#: So many places of pieces are counted together.
PLACES = 4_000_000
FLOOR = 0.1  # counts added to each piece
LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class PieceKeys:
    """Sorted hashes of a vocabulary's pieces, and the lengths in bytes that pieces have."""

    hashes: np.ndarray
    sizes: list[int]


def vocabulary_keys(pieces: list[str]) -> PieceKeys:
    """Keys of the distinct lower-case pieces, and of all bytes."""
    texts = {p.replace("▁", "").lower().encode() for p in pieces} | {bytes([b]) for b in range(256)}
    texts.discard(b"")
    keys = {sum(int(LETTERS[b]) * pow(BASE, i, 2**64) for i, b in enumerate(t)) % 2**64 for t in texts}
    return PieceKeys(np.array(sorted(keys), np.uint64), sorted({len(t) for t in texts}))


class PieceIndex:
    """Finds the numbers of many hashes at once, ``len(keys)`` for those not in the vocabulary.

    Two tables: the second holds the few keys that share a slot of the first.
    """

    BITS = 18

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(0))
        self.tables, left, factor = [], np.arange(len(keys)), BASE
        while len(left) or len(self.tables) < 2:
            table = np.full(1 << self.BITS, len(keys), np.int32)
            slots = self._slots(keys[left], factor)
            table[slots] = left
            self.tables.append((factor, table))
            left, factor = left[table[slots] != left], factor * factor % 2**64

    def _slots(self, hashes: np.ndarray, factor: int) -> np.ndarray:
        return (hashes * np.uint64(factor) >> np.uint64(64 - self.BITS)).view(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(hashes.shape, len(self.keys) - 1, np.int32)
        for factor, table in self.tables:
            at = table[self._slots(hashes, factor)]
            out = np.where(self.keys[at] == hashes, at, out)
        return out


@dataclass(frozen=True)
class Words:
    """The distinct words of a chunk of texts, longest first, and each text's words among them."""

    data: np.ndarray
    begin: np.ndarray
    lengths: np.ndarray
    which: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        words, starts, begin, end = word_hashes(data, offsets, WORDS)
        _, first, which = np.unique(words, return_index=True, return_inverse=True)
        order = np.argsort(begin[first] - end[first], kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        first = first[order]
        return cls(data, begin[first], (end - begin)[first], place[which], starts)

    def fits(self, index: PieceIndex, sizes: list[int]) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
        """(end, [(sizes, pieces)]) for every end: the piece of each size that fits there in each
        word that is long enough, which are the first ones."""
        longest = int(self.lengths.max(initial=0))
        ahead, back = powers(BASE, longest), powers(INVERSE, longest)
        kept = sizes[-1] + 1
        sums = np.zeros((kept, len(self.lengths)), np.uint64)  # of the last positions, in turn
        for end in range(1, longest + 1):
            n = int(np.searchsorted(-self.lengths, -end, "right"))
            letters = LETTERS[self.data[self.begin[:n] + (end - 1)]]
            sums[end % kept, :n] = sums[(end - 1) % kept, :n] + letters * ahead[end - 1]
            fitting = np.array(sizes[:bisect_right(sizes, end)])
            yield end, [(part, index.find((sums[end % kept, :n] - sums[(end - part) % kept, :n]) * back[end - part][:, None]))
                        for part in ([fitting] if n <= FEW else fitting[:, None])]


def _log_ways(words: Words, index: PieceIndex, chances: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Per word and language, the logarithm of the sum over all segmentations."""
    shape = (len(words.lengths), chances.shape[1])
    kept = sizes[-1] + 1
    ways, scale, logs = np.zeros((kept, *shape)), np.zeros(shape), np.zeros(shape)
    ways[0] = START
    for end, parts in words.fits(index, sizes):
        n = parts[0][1].shape[1]
        now = sum(np.einsum("snl,snl->nl", ways[(end - part) % kept, :n], chances[pieces]) for part, pieces in parts)
        ways[end % kept, :n] = now
        if words.lengths[n - 1] == end:
            done = slice(int(np.searchsorted(-words.lengths, -end, "left")), n)
            logs[done] = np.log(now[done]) + scale[done] - np.log(START)
        if end >= SCALED_FROM and end % SCALED_EVERY == 0:
            top = ways[:, :n].max(axis=0)
            ways[:, :n] *= START / top
            scale[:n] += np.log(top) - np.log(START)
    return logs


def _count(words: Words, uses: np.ndarray, index: PieceIndex, keys: PieceKeys) -> np.ndarray:
    """How often each piece fits, by language; ``uses`` has how often a language has each word."""
    totals = np.zeros((len(uses), len(keys.hashes) + 1))
    found, held = [], 0

    def add():
        pieces = np.concatenate([p.ravel() for p in found])
        for own, total in zip(uses, totals):
            times = np.concatenate([np.broadcast_to(own[:p.shape[1]], p.shape).ravel() for p in found])
            total += np.bincount(pieces, times, minlength=len(total))

    for _, parts in words.fits(index, keys.sizes):
        found += [pieces for _, pieces in parts]
        held += sum(pieces.size for _, pieces in parts)
        if held > PLACES:
            add()
            found, held = [], 0
    if found:
        add()
    return totals[:, :-1]


def train(texts: DataFrame, keys: PieceKeys) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities from (text, lang) rows."""
    def count(batches):
        index, totals = PieceIndex(keys.hashes), {}
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                words = Words.of(data, offsets)
                names, own_lang = np.unique(np.array(part.column("lang").to_pylist(), str), return_inverse=True)
                own_lang = np.repeat(own_lang, np.diff(words.starts))
                uses = np.array([np.bincount(words.which[own_lang == i], minlength=len(words.lengths))
                                 for i in range(len(names))])
                for lang, own in zip(names.tolist(), _count(words, uses, index, keys)):
                    totals[lang] = totals.get(lang, 0) + own
        for lang, own in totals.items():
            held = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(held), pa.string()), pa.array(held),
                                              pa.array(own[held])], names=["lang", "piece", "n"])

    table = (texts.select("text", "lang").mapInArrow(count, "lang string, piece long, n double")
             .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())  # languages x vocabulary
    langs = sorted(table["lang"].unique())
    counts = np.full((len(langs), len(keys.hashes)), FLOOR)
    counts[np.searchsorted(langs, table["lang"]) if langs else [], table["piece"]] += table["n"]
    return langs, counts / counts.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, langs: list[str], chances: np.ndarray, keys: PieceKeys, text: str = "text") -> DataFrame:
    """The documents' other columns with ``lang_pred`` and ``score``, its posterior probability."""
    shared = docs.sparkSession.sparkContext.broadcast((langs, np.vstack([chances.T, np.zeros(len(langs))]), keys))
    kept = [c for c in docs.columns if c not in (text, "lang_pred", "score")]

    def run(batches):
        langs, chances, keys = shared.value
        index = PieceIndex(keys.hashes)
        for batch in batches:
            for part, data, offsets in chunks(batch, text):
                words = Words.of(data, offsets)
                logs = _log_ways(words, index, chances, keys.sizes)
                owner = np.repeat(np.arange(len(part)), np.diff(words.starts))
                total = np.column_stack([np.bincount(owner, logs[words.which, i], minlength=len(part))
                                         for i in range(len(langs))]) if langs else np.zeros((len(part), 1))
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                known = [bool(langs) and LETTER.search(v.as_py() or "") is not None for v in part.column(text)]
                best, share = total.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept),
                     pa.array([langs[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                     pa.array(np.where(known, share, 0.0))], names=[*kept, "lang_pred", "score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    return docs.mapInArrow(run, ", ".join([*fields, "lang_pred string", "score double"]))
