"""BPE encoding and decoding with a corpus-built lexicon.

The words of the whole corpus are counted in Spark; the most frequent ones are encoded once
and compiled into a minimal acyclic transducer (``lexicon``). Tasks map it, look the words
of their documents up in it, and merge the words it doesn't hold exactly, pair by pair. The
lexicon only saves work: ids are the same with any lexicon, an empty one included.

Defined results: a null text encodes as an empty one; special tokens in a text become their
own ids; a word of any length is merged whole in O(n log n).
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.lexicon import Lexicon, compile_lexicon

#: Splits normalised text into words; white space between them is dropped.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
#: The same for lower-case Latin-1 text, which the standard library splits much faster.
LATIN_LETTERS, LATIN_NUMBERS = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾"
LATIN_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN_LETTERS}]+|[{LATIN_NUMBERS}]"
                          rf"|[^\t-\r \x85\xa0{LATIN_LETTERS}{LATIN_NUMBERS}]+")
END = "</w>"
#: Words that the lexicon holds at most; what a task remembers of other words at most.
LEXICON_WORDS = 100_000
REMEMBERED = 300_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where it is printable,
    else the next free one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in plain else next(free)) for b in range(256)]


class WordBpe:
    """Encodes and decodes text with the vocabulary and merges of a tokenizer file."""

    def __init__(self, description: str, lexicon: bytes | None = None):
        parts = json.loads(description)
        self.vocabulary = parts["model"]["vocab"]
        self.ranks = {tuple(m): r for r, m in enumerate(parts["model"]["merges"])}
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.names = {i: t for t, i in (self.vocabulary | special).items()}
        self.special = {t: i.to_bytes(4, "little") for t, i in special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.pieces = regex.compile(PIECES)
        self.letters = byte_letters()
        self.lexicon = Lexicon(lexicon) if lexicon else None
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Merges the word's lowest-ranked pairs, leftmost first, until none is left."""
        parts: list[str | None] = [self.letters[b] for b in word.encode()]
        parts[-1] += END
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        queue = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                 if (r := self.ranks.get((a, b))) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = a + b, None, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0:
                    pair = (parts[left], parts[right])
                    if (r := self.ranks.get(pair)) is not None:
                        heapq.heappush(queue, (r, left, *pair))
        return [self.vocabulary[p] for p in parts if p is not None]

    def words(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
            return LATIN_PIECES.findall(text.lower())
        except UnicodeEncodeError:  # upper-case sigma has one lower case here, wherever it stands
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            return self.pieces.findall(text.lower())

    def _learn(self, words: set[str]) -> None:
        """Finds the ids of words not yet known: in the lexicon, else by merging."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        held = self.lexicon.find([w.encode() for w in new]) if self.lexicon else [None] * len(new)
        for word, ids in zip(new, held):
            self.known[word] = ids or b"".join(i.to_bytes(4, "little") for i in self.merge(word))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [[self.special.get(part) or self.words(part) for part in
                  (self.cut.split(text) if self.cut else [text])] for text in texts]
        self._learn({w for parts in split for part in parts if isinstance(part, list) for w in part})
        return [b"".join(part if isinstance(part, bytes) else b"".join(map(self.known.__getitem__, part))
                         for part in parts) for parts in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' names, joined by spaces: this vocabulary has no decoder of its own."""
        return " ".join(map(self.names.__getitem__, memoryview(ids).cast("I")))


def frequent_words(docs: DataFrame, text: str, most: int = LEXICON_WORDS) -> list[str]:
    """The corpus's most frequent words, from counts over all documents."""
    words = docs.select(F.explode(F.regexp_extract_all(
        F.lower(F.col(text)), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = words.groupBy("word").count().where("count > 1")
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(most).collect()]


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text",
           digests: bool = False) -> DataFrame:
    """The documents with ``n_tokens`` and ``ids``, the token ids as little-endian uint32.

    With ``digests``, SHA-256 digests of the ids and of the decoded text instead of the ids;
    the text column is then left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        description = file.read()
    coder = WordBpe(description)
    lexicon = compile_lexicon({w.encode(): coder.merge(w) for w in frequent_words(docs, text)})
    shared = docs.sparkSession.sparkContext.broadcast((description, lexicon.tobytes()))
    kept = [c for c in docs.columns if not (digests and c == text) and c not in
            ("n_tokens", "ids", "ids_sha256", "decoded_sha256")]
    new = ["ids_sha256 string", "decoded_sha256 string"] if digests else ["ids binary"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordBpe(*shared.value)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                out = []
                for ids in coder.encode([v.as_py() or "" for v in batch.column(text)]):
                    rest = [hashlib.sha256(ids).hexdigest(), hashlib.sha256(
                        coder.decode(ids).encode()).hexdigest()] if digests else [ids]
                    out.append((len(ids) // 4, *rest))
                columns = [batch.column(c) for c in kept]
                kinds = [pa.int64(), *([pa.string()] * 2 if digests else [pa.binary()])]
                columns += [pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "n_tokens", *[n.split()[0] for n in new]])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    return docs.mapInArrow(run, ", ".join([*fields, "n_tokens long", *new]))
