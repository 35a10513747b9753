"""Cross-tokenizer alignment: which tokens of one tokenizer stand for which of another.

Both tokenizers cut the same bytes into tokens. The tokens of both are taken as intervals and
coalesced: sorted by where they start, with a running maximum of where they end, a new group begins
wherever a start reaches that maximum. Within a group every token of one side is linked with every one of the
other. How often two ids are linked across the corpus tells their true counterparts from accidents.

Both tokenizers begin a new token at a space that follows a word, so words are aligned apart, each
once for as long as a task remembers it, and a text's alignment is put together from its words'.

Each text is tokenized once; its linked id pairs are stored, packed. Counts of frequent pairs, up
to a fixed number, are sent to all tasks; those of the others are joined.

Defined results: a text that is null or empty, or whose tokens don't give back its bytes, has no
tokens; rows that repeat each count as a document; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.llm.bpe import byte_letters
from ladderlake.llm.wordhash import chunks
from ladderlake.session import cut_lineage

#: White space from a space on, and what follows up to the next space after a word.
WORD = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")
#: How the byte-level tokenizer splits a text before it merges bytes.
BYTE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = "▁"
#: What stands behind an id in a text of groups: before one more of its side, the other side, the next group.
MARKS = (b",", b"|", b";")
#: Words that a task remembers, links of a group that are listed singly, partial counts that a task
#: gathers, and pairs whose counts all tasks get.
REMEMBERED = 250_000
FEW_LINKS = 1000
GATHERED = 4_000_000
FREQUENT = 1_000_000


def coalesced(start: np.ndarray, end: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the intervals by start, and in that order the number of each one's group."""
    order = np.lexsort((side, start))
    reached = np.maximum.accumulate(end[order])
    return order, np.cumsum(np.concatenate([[False], start[order][1:] >= reached[:-1]]))


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, int)


def _each(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the stretches that begin at ``starts``, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _pair(merge: str | list[str]) -> list[str]:
    return merge.split(" ") if isinstance(merge, str) else merge


class Aligner:
    """Aligns the tokens of a byte-level BPE (A) with those of a piece model (B)."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        parts = json.loads(byte_tokenizer)
        special = {t["content"] for t in parts["added_tokens"]}  # in a text they are ordinary text
        byte_of = {c: i for i, c in enumerate(byte_letters())}
        vocabulary = {bytes(map(byte_of.__getitem__, t)): i for t, i in parts["model"]["vocab"].items() if t not in special}
        merged = [vocabulary[bytes(map(byte_of.__getitem__, "".join(m)))] for m in map(_pair, parts["model"]["merges"])]
        if merged != sorted(merged):
            raise ValueError("the byte tokenizer's ids don't follow the order of its merges")
        self.a = tiktoken.Encoding("bytes", pat_str=BYTE_PIECES, mergeable_ranks=vocabulary, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece holds a space after a word, so words can't be aligned apart")
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        #: A space that ends a text: alone, it would be an empty text, which has no pieces.
        self.last_space = self.b.encode("a ")[len(self.b.encode("a")):]
        self.a_size, self.b_size = (np.array([len(t) for t in own]) for own in (self.a_bytes, self.b_bytes))
        #: Each id as text, followed by what may stand behind it.
        self.written = [b"%d%s" % (i, mark) for own in (self.a_bytes, pieces) for i in range(len(own)) for mark in MARKS]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[bytes] = []  # of each word as text; empty where bytes differ
        self.numbers = np.zeros((4, 0), np.int64)  # tokens A, tokens B, groups, links
        self.first = np.zeros(1, np.int64)  # where each word's pairs begin
        self.pairs = np.zeros((2, 0), np.int64)  # id pair, links

    def _drop_unlike(self, words: list[str], ids: list[list[list[int]]]) -> None:
        """Takes all tokens from words whose bytes neither side, or only one, gives back."""
        text = "".join(words).encode()
        ends = np.cumsum([len(w.encode()) for w in words])
        for own, names, size in zip(ids, (self.a_bytes, self.b_bytes), (self.a_size, self.b_size)):
            flat = list(chain.from_iterable(own))
            reached = np.concatenate([[0], np.cumsum(size[flat])])[np.cumsum(list(map(len, own)))]
            if (reached != ends).any() or b"".join(map(names.__getitem__, flat)) != text:
                for i, word in enumerate(words):
                    if b"".join(map(names.__getitem__, own[i])) != word.encode():
                        ids[0][i] = ids[1][i] = []

    def learn(self, words: set[str]) -> None:
        """Aligns the words not yet known."""
        new = list(words - self.known.keys())
        if not new:
            return
        ids = [list(map(self.a.encode_ordinary, new)), self.b.encode([w[1:] for w in new], num_threads=1)]
        if " " in words and " " not in self.known:
            ids[1][new.index(" ")] = list(self.last_space)
        self._drop_unlike(new, ids)
        flat = [np.fromiter(chain.from_iterable(own), np.int64) for own in ids]
        sizes = [size[own] for own, size in zip(flat, (self.a_size, self.b_size))]
        end = np.concatenate([np.cumsum(own) for own in sizes])
        side = np.repeat([0, 1], [len(own) for own in flat])
        order, group = coalesced(end - np.concatenate(sizes), end, side)
        n_groups = int(group[-1]) + 1 if len(group) else 0
        groups = [group[side[order] == s] for s in (0, 1)]
        lengths = [np.fromiter(map(len, own), np.int64, len(new)) for own in ids]
        word = np.zeros(n_groups, np.int64)
        word[groups[0]] = np.repeat(np.arange(len(new)), lengths[0])

        both = np.concatenate(groups) * 2 + side
        order = np.argsort(both, kind="stable")  # group by group, A before B
        mark = np.concatenate([np.diff(both[order]), [1]])[:len(both)]  # 0: same side; else a side begins
        mark = np.where(mark == 0, 0, np.where(both[order] % 2 == 0, 1, 2))
        at = np.concatenate([flat[0], flat[1] + len(self.a_bytes)])[order] * len(MARKS) + mark
        texts = list(map(self.written.__getitem__, at.tolist()))
        cut = np.concatenate([[0], np.cumsum(lengths[0] + lengths[1])]).tolist()
        self.groups += [b"".join(texts[a:b]) for a, b in zip(cut, cut[1:])]

        found = [(g, own, np.ones(len(g), np.int64)) for g, own in zip(groups, flat)]
        if np.prod([np.bincount(g, minlength=1).max() for g in groups]) > FEW_LINKS:  # e.g. very long white space
            found = []
            for g, own in zip(groups, flat):  # each group's distinct ids with their number
                keys, n = np.unique(g << 32 | own, return_counts=True)
                found.append((keys >> 32, keys & 0xFFFFFFFF, n))
        (ga, a, n_a), (gb, b, n_b) = found
        first = np.searchsorted(gb, np.arange(n_groups + 1))
        sizes = np.diff(first)[ga]
        left, right = np.repeat(np.arange(len(a)), sizes), _each(first[:-1][ga], sizes)
        links = n_a[left] * n_b[right]
        at = word[ga[left]]
        count = lambda w, n=None: np.bincount(w, n, len(new)).astype(np.int64)
        numbers = [*lengths, count(word), count(at, links)]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.numbers = np.concatenate([self.numbers, numbers], axis=1)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(count(at))])
        self.pairs = np.concatenate([self.pairs, [a[left] * len(self.b_bytes) + b[right], links]], axis=1)

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], list[np.ndarray]]:
        """Per text: numbers of tokens A and B, groups and links; a digest of the groups; and its
        distinct id pairs with their links."""
        if len(self.known) > REMEMBERED:
            self.forget()
        words = [WORD.findall(" " + text) if text else [] for text in texts]
        self.learn(set().union(*words))
        numbers, digests, places = np.zeros((4, len(texts)), np.int64), [], []
        for i, own in enumerate(words):
            held = list(map(self.known.__getitem__, own))
            groups = list(map(self.groups.__getitem__, held))
            if not all(groups):
                held = []
            places.append(np.array(held, np.int64))
            digests.append(hashlib.sha256(b"".join(groups)[:-1]).hexdigest() if held else "")
            numbers[:, i] = self.numbers[:, places[i]].sum(axis=1)
        text = np.repeat(np.arange(len(texts)), [len(p) for p in places])
        held, times = np.unique(text << 32 | np.concatenate([*places, np.zeros(0, np.int64)]), return_counts=True)
        text, word = held >> 32, held & 0xFFFFFFFF
        sizes = np.diff(self.first)[word]
        at = _each(self.first[word], sizes)
        n_pairs = len(self.a_bytes) * len(self.b_bytes)
        key, links = np.repeat(text, sizes) * n_pairs + self.pairs[0][at], self.pairs[1][at] * np.repeat(times, sizes)
        key, links = _summed([np.stack([key, links])])
        cut = np.searchsorted(key, np.arange(len(texts) + 1) * n_pairs)
        both = np.stack([key % n_pairs, links])
        return numbers, digests, [both[:, a:b] for a, b in zip(cut, cut[1:])]


def packed(pairs: np.ndarray) -> bytes:
    """Ascending pairs and their links in few bytes."""
    steps = np.stack([np.diff(pairs[0], prepend=0), pairs[1]]).astype("<i8")
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    flat = np.frombuffer(pa.decompress(data, 16 * n, "zstd", asbytes=True), np.uint8)
    pairs = np.ascontiguousarray(flat.reshape(8, -1).T).view("<i8").reshape(2, n).copy()
    pairs[0] = np.cumsum(pairs[0])
    return pairs


def _summed(parts: list[np.ndarray]) -> np.ndarray:
    """One (key, number) column per distinct key."""
    both = np.concatenate(parts, axis=1)
    both = both[:, np.argsort(both[0])]
    runs = _runs(both[0])[:-1]
    return np.stack([both[0][runs], np.add.reduceat(both[1], runs)]) if len(runs) else both


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n): how many documents hold each linked id pair; counted in tasks first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held, total = [], 0, np.zeros((2, 0), np.int64)
        row = lambda t: pa.RecordBatch.from_arrays([pa.array(t[0]), pa.array(t[1])], names=["pair", "n"])
        for batch in batches:
            for data, n in zip(batch.column("pairs"), batch.column("n_pairs").to_pylist()):
                held.append(unpacked(data.as_py(), n))
                held[-1][1] = 1
                n_held += n
                if n_held > GATHERED:
                    total, held, n_held = _summed([total, *held]), [], 0
                    if total.shape[1] > GATHERED:
                        yield row(total)
                        total = total[:, :0]
        yield row(_summed([total, *held]))

    return (aligned.select("pairs", "n_pairs").mapInArrow(count, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")))


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_col: str = "doc_id",
          text: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) per document.

    ``byte_tokenizer`` and ``piece_model`` are the tokenizers' files. A pair's count is the number of documents
    that hold it linked; ``n_best`` are the links whose pair has the highest count of its A id, and
    ``count_sum`` adds up the counts of all links. ``groups_sha256`` is a digest of the groups' ids.
    """
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_model, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for batch in batches:
            for part, _, _ in chunks(batch, "text"):
                numbers, digests, pairs = aligner.align(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *[pa.array(n) for n in numbers], pa.array(digests, pa.string()),
                     pa.array([p.shape[1] for p in pairs], pa.int64()), pa.array([packed(p) for p in pairs], pa.binary())],
                    names=["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_pairs", "pairs"])

    kind = docs.schema[id_col].dataType.simpleString()
    numbers = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    aligned = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
                          .mapInArrow(tokenize, f"id {kind}, {numbers}, n_pairs long, pairs binary")
                          .withColumn("row", F.monotonically_increasing_id()))

    n_pieces = sentencepiece.SentencePieceProcessor(model_proto=files.value[1]).get_piece_size()
    of_one = Window.partitionBy(F.floor(F.col("pair") / n_pieces))  # as many rows as there are pieces at most
    counts = cut_lineage(_pair_counts(aligned).withColumn("best", F.col("n") == F.max("n").over(of_one)))
    step = F.floor(F.log2("n") * 8)
    steps = sorted(counts.groupBy(step.alias("step")).agg(F.count("*").alias("pairs")).collect(), reverse=True)
    sums = np.cumsum([s["pairs"] for s in steps])
    taken = int((sums <= frequent).sum())  # whole steps, from the most frequent pairs down
    least = steps[taken - 1]["step"] if taken else None
    often = F.lit(False) if least is None else step >= least
    table = counts.where(often).toArrow()
    pairs = table["pair"].to_numpy()
    order = np.argsort(pairs)
    shared = docs.sparkSession.sparkContext.broadcast(
        (pairs[order], np.stack([table["best"].to_numpy(), table["n"].to_numpy()])[:, order].astype(np.int64)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = shared.value
        for batch in batches:
            sums, rest = [], []
            for data, n in zip(batch.column("pairs"), batch.column("n_pairs").to_pylist()):
                own = unpacked(data.as_py(), n)
                at = np.minimum(np.searchsorted(known, own[0]), max(len(known) - 1, 0))
                there = known[at] == own[0] if len(known) else np.zeros(n, bool)
                sums.append((values[:, at[there]] * own[1, there]).sum(axis=1))
                rest.append(own[:, ~there])
            flat = np.concatenate([*rest, np.zeros((2, 0), np.int64)], axis=1)
            rare = pa.StructArray.from_arrays([pa.array(flat[0]), pa.array(flat[1])], names=["pair", "links"])
            offsets = np.cumsum([0, *[r.shape[1] for r in rest]]).astype(np.int32)
            sums = np.array(sums, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy()),
                 pa.ListArray.from_arrays(pa.array(offsets), rare)], names=[*kept, "n_best", "count_sum", "rare"])

    kept = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    summed = cut_lineage(aligned.mapInArrow(
        add_up, f"row long, id {kind}, {numbers}, n_best long, count_sum long, rare array<struct<pair: long, links: long>>"))
    rare = (summed.select("row", F.inline("rare")).join(counts.where(~often), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("links") * F.col("n")).alias("more")))
    plus = lambda c, more: (F.col(c) + F.coalesce(more, F.lit(0))).alias(c)
    return summed.join(rare, "row", "left").select(
        "id", "n_a", "n_b", "n_groups", "n_links", plus("n_best", "more_best"), plus("count_sum", "more"), "groups_sha256")
