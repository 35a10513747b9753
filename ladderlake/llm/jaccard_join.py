"""Similarity join of documents on word shingles, with a size-aware heavy-light index.

Two documents link when the Jaccard similarity of their shingle sets reaches the threshold.
Sets that similar share at least one shingle among the rarest few of each, and at least two
if one more is looked at. Small sets are indexed under every pair of their rarest shingles,
which hardly ever meet by chance; large sets, which have too many pairs, are found by
scanning the inverted lists of single shingles. The boundary is where pairs start to cost
more than the expected scans. Sets just under the boundary stand in both indexes, so links
across it are found too. How rare a shingle is comes from a count sketch over all documents;
a poor estimate costs time, not results.

Most of these keys belong to one set alone and link nothing. So bare keys are compared first,
as 32-bit remainders in buckets that grow in number with the corpus, and leave a bit map of
those that occur twice. Only keys that hit the map are written with their sets. The map has a
bit per shingle up to a fixed size; a full one lets more keys through and loses none.

Equal sets form one class. In each long inverted list all classes are first compared with a few of
them; what then hangs together needs no further comparison, and those still apart are compared with
more, until the few that are left are compared pair by pair. No pair is compared twice. So a group of
near copies costs its size, not its square, and no link between components is lost.

Defined results: a text that is null or without words has no shingles and links with nothing;
repeated rows and ids are linked by their texts; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.bitmaps import hits, of_keys, of_repeats
from ladderlake.llm.common import WORD, boxed, row_key
from ladderlake.llm.components import components
from ladderlake.llm.wordhash import chunks, mixed, shingles, word_hashes
from ladderlake.session import cut_lineage

SKETCH_BITS = 18
#: With how many of its classes a long list is compared first, and how many times as many each time after.
FIRST_CENTRES, MORE_CENTRES = 4, 16


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for part, data, offsets in chunks(batch, "text"):
            yield part, shingles(*word_hashes(data, offsets)[:2], words)


def _class_id(tokens: np.ndarray) -> int:
    """A 63-bit id of a set; sets are equal where their ids are."""
    place = np.arange(1, len(tokens) + 1, dtype=np.uint64)
    return int(np.bitwise_xor.reduce(mixed(tokens + place * place))) >> 1


def _rarest(tokens: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    weight = counts[tokens >> np.uint64(64 - SKETCH_BITS)]
    return tokens[np.lexsort((tokens, weight))[:n]]


def _margin(size: int, percent: int) -> int:
    """How many shingles of a set may be missing from a similar one."""
    return size - -(-size * percent // 100)


def boundary(counts: np.ndarray, percent: int) -> int:
    """Up to which size pairs of shingles cost less than scanning their lists.

    The spread of the sketch's counts gives the length of the list that an average shingle
    stands in.
    """
    total = counts.sum()
    length = float(((counts - counts.mean()) ** 2).sum() / total) if total else 0.0
    size = 1
    while size < 64:
        n = _margin(size + 1, percent) + 1
        if n * (n + 1) / 2 > n * (1 + length):
            break
        size += 1
    return size


def jaccard_classes(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 75) -> DataFrame:
    """(row_key, id, n_shingles, class_id, label) per document; linked documents share a label."""
    texts = docs.select(row_key(id_col, text).alias("row_key"), F.col(id_col).alias("id"),
                        F.col(text).alias("text"))
    bodies = texts.select("text")

    def measure(batches):
        for part, sets in _sets(batches, words):
            yield pa.RecordBatch.from_arrays(
                [part.column("row_key"), part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_class_id(s) if len(s) else None for s in sets], pa.int64())],
                names=["row_key", "id", "n_shingles", "class_id"])

    def sketch(batches):
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for _, sets in _sets(batches, words):
            every = np.concatenate(sets) >> np.uint64(64 - SKETCH_BITS)
            counts += np.bincount(every.astype(np.int64), minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["slot", "n"])

    kind = docs.schema[id_col].dataType.simpleString()
    measured = cut_lineage(texts.mapInArrow(
        measure, f"row_key long, id {kind}, n_shingles long, class_id long"))
    counts = np.zeros(1 << SKETCH_BITS, np.int64)  # of a fixed size, whatever the corpus
    table = bodies.mapInArrow(sketch, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    light = boundary(counts, percent)
    shared = docs.sparkSession.sparkContext.broadcast(counts.astype(np.float32))

    def keys_of(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The keys that a set is indexed under, and what it holds from each one's shingle on."""
        counts, size = shared.value, len(tokens)
        keys, rooms = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
        if 2 < size <= light:
            few = _rarest(tokens, counts, _margin(size, percent) + 2)
            keys.append(mixed(np.array([int(a) * 3 + int(b) & (1 << 64) - 1 for a, b in combinations(
                few.tolist(), 2)], np.uint64)))
            rooms.append(np.full(len(keys[-1]), size, np.int32))
        if size * 100 > light * percent and size > 2:
            keys.append(_rarest(tokens, counts, _margin(size, percent) + 1))
            rooms.append(size - np.arange(len(keys[-1]), dtype=np.int32))
        return np.concatenate(keys), np.concatenate(rooms)

    def classes(batches):
        """(class id, set) of each distinct set of a task, by batch."""
        seen = set()
        for _, sets in _sets(batches, words):
            new = {own: s for s in sets if len(s) and (own := _class_id(s)) not in seen}
            seen.update(new)
            yield new

    twice = of_repeats(bodies, lambda batches: (keys_of(s)[0] for new in classes(batches) for s in new.values()),
                       int(counts.sum()))

    def index(batches):
        for new in classes(batches):
            found = [(own, len(s), *keys_of(s)) for own, s in new.items()]
            if not found:
                continue
            owners, sizes, keys, rooms = zip(*found)
            each = [len(k) for k in keys]
            keys = np.concatenate(keys)
            kept = hits(twice.value, keys)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[kept].view(np.int64)), pa.array(np.repeat(np.array(owners, np.int64), each)[kept]),
                 pa.array(np.repeat(np.array(sizes, np.int32), each)[kept]), pa.array(np.concatenate(rooms)[kept])],
                names=["key", "class_id", "size", "room"])

    postings = bodies.mapInArrow(index, "key long, class_id long, size int, room int").repartition("key")
    whole = F.struct("class_id", "size", "room")  # all columns, so that both uses share one shuffle
    lists = (postings.groupBy("key").agg(F.min(whole).alias("low"), F.max(whole).alias("high"))
             .where("low.class_id < high.class_id").select("key"))
    meeting = cut_lineage(postings.join(lists, "key").distinct())

    holders = measured.where("class_id IS NOT NULL").groupBy("class_id").agg(F.min("row_key").alias("row_key"))
    holders = cut_lineage(holders)
    keyed = texts.select("row_key", "text")
    labels = cut_lineage(meeting.select(F.col("class_id").alias("node"), F.col("class_id").alias("label")).distinct())
    apart, compared = meeting.withColumn("label", F.col("class_id")), None
    longest = meeting.groupBy("key").count().agg(F.max("count")).first()[0] or 0
    for centres in _centres(longest):
        pairs = _all_pairs(apart, percent) if centres is None else _stars(apart, centres, percent)
        pairs = cut_lineage(pairs.join(compared, ["a", "b"], "left_anti") if compared else pairs)
        compared = compared.union(pairs) if compared else pairs
        links = pairs
        for kind in (np.uint16, np.uint64):  # short hashes can only add to an overlap: most pairs end there
            links = cut_lineage(_linked(links, _packed(links, keyed, holders, words, kind), percent, kind))
        if not links.isEmpty():
            joined = components(_relabelled(links, labels)).select(F.col("node").alias("label"), F.col("label").alias("to"))
            renamed = lambda df: (df.join(joined, "label", "left").withColumn("label", F.coalesce("to", "label"))
                                  .select(df.columns))
            labels = cut_lineage(renamed(labels))
            if centres is not None:
                apart = _apart(renamed(apart))
    return (measured.join(labels.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("row_key", "id", "n_shingles", "class_id",
                    F.coalesce("label", "class_id").alias("label")))


def _centres(longest: int) -> list[int | None]:
    """With how many of its classes each list is compared in turn; None stands for all of them.

    Each comparison leaves few classes outside the large groups, so the next one can afford more.
    """
    steps = []
    while FIRST_CENTRES * MORE_CENTRES ** (len(steps) + 1) <= longest:
        steps.append(FIRST_CENTRES * MORE_CENTRES ** len(steps))
    return [*steps, None]


def _apart(rows: DataFrame) -> DataFrame:
    """The rows of lists that hold more than one label."""
    lists = rows.groupBy("key").agg(F.min("label").alias("l"), F.max("label").alias("h")).where("l < h")
    return cut_lineage(rows.join(lists.select("key"), "key", "left_semi"))


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether two classes that meet in a list can be similar.

    If the shingle is the rarest that they share, they share no more than either holds from
    there on. Similar classes pass in the list of that shingle at least.
    """
    most = F.least(F.col(f"{x}room"), F.col(f"{y}room"))
    return most * (100 + percent) >= (F.col(f"{x}size") + F.col(f"{y}size")) * percent


def _pairs(x: DataFrame, y: DataFrame, percent: int, *more: Column) -> DataFrame:
    """The (a, b) pairs of classes, a < b, that meet in a list, are apart and may link."""
    met = (F.col("x.key") == F.col("y.key")) & (F.col("x.label") != F.col("y.label")) & _may_link("x.", "y.", percent)
    for condition in more:
        met &= condition
    return (x.alias("x").join(y.alias("y"), met)
            .select(F.least("x.class_id", "y.class_id").alias("a"), F.greatest("x.class_id", "y.class_id").alias("b"))
            .distinct())


def _stars(apart: DataFrame, centres: int, percent: int) -> DataFrame:
    """Pairs of up to ``centres`` classes of each list with the others.

    Which ones depends on the class alone, so that lists of the same classes choose the same.
    """
    place = F.xxhash64("class_id", F.lit(centres))
    chosen = (apart.groupBy("key", F.pmod(place, F.lit(centres)).alias("slot"))
              .agg(F.min(F.struct(place.alias("place"), "class_id", "size", "room", "label")).alias("c"))
              .select("key", "c.class_id", "c.size", "c.room", "c.label"))
    return _pairs(apart, chosen, percent)


def _all_pairs(apart: DataFrame, percent: int) -> DataFrame:
    """All pairs of a list's classes that are still apart."""
    return _pairs(apart, apart, percent, F.col("x.class_id") < F.col("y.class_id"))


def _relabelled(links: DataFrame, labels: DataFrame) -> DataFrame:
    to = lambda c: labels.select(F.col("node").alias(c), F.col("label").alias(f"{c}_label"))
    return (links.join(to("a"), "a").join(to("b"), "b")
            .select(F.col("a_label").alias("a"), F.col("b_label").alias("b")).distinct())


def _packed(pairs: DataFrame, texts: DataFrame, holders: DataFrame, words: int, kind: type) -> DataFrame:
    """(class_id, tokens) of the classes in pairs, and of a few others that hit the same bits.

    Tokens are the highest bits of a set's hashes, as many as ``kind`` has, in order. They are made
    anew from one text of each class, which ``holders`` names.
    """
    shift = np.uint64(64 - 8 * np.dtype(kind).itemsize)
    classes = pairs.select(F.explode(F.array("a", "b")).alias("class_id"))
    needed = of_keys(holders.join(classes, "class_id", "left_semi").select(F.col("row_key").alias("key")))

    def held(batches):
        for batch in batches:
            keys = batch.column("row_key").to_numpy().view(np.uint64)
            yield batch.filter(pa.array(hits(needed.value, mixed(keys))))

    def pack(batches):
        seen = set()
        for _, sets in _sets(held(batches), words):
            new = {own: s for s in sets if len(s) and (own := _class_id(s)) not in seen}
            seen.update(new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(new), pa.int64()),
                 pa.array([(s >> shift).astype(kind).tobytes() for s in new.values()], pa.binary())],
                names=["class_id", "tokens"])

    return texts.mapInArrow(pack, "class_id long, tokens binary").dropDuplicates(["class_id"])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int, kind: type) -> DataFrame:
    """Those (a, b) pairs of classes whose sets are similar enough, as far as their tokens tell."""
    def compare(batches):
        for batch in batches:
            keep, last, left = [], None, None
            for a, x, y in zip(*(batch.column(c) for c in ("a", "x", "y"))):
                if a != last:
                    last, left = a, np.frombuffer(x.as_py(), kind)
                right = np.frombuffer(y.as_py(), kind)
                at = np.minimum(np.searchsorted(left, right), len(left) - 1)
                both = int((left[at] == right).sum())
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda node, name: sets.select(F.col("class_id").alias(node), F.col("tokens").alias(name))
    return pairs.join(side("b", "y"), "b").join(side("a", "x"), "a").mapInArrow(compare, "a long, b long")


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of linked ones: that with the smallest id, then key.

    Documents without words link with nothing and all stay.
    """
    classes = jaccard_classes(docs, id_col, text)
    alone = classes.where("label IS NULL").select("row_key").distinct()
    first = (classes.where("label IS NOT NULL").groupBy("label")
             .agg(F.min(F.struct(F.col("id").isNull(), "id", "row_key")).alias("first"))
             .select(F.col("first.row_key").alias("row_key")))
    keyed = boxed(docs, row_key=row_key(id_col, text))
    repeats = keyed.where(F.col("row")[text].rlike(WORD))
    return (repeats.join(first, "row_key", "left_semi").dropDuplicates(["row_key"])
            .union(keyed.join(alone, "row_key", "left_semi")).select("row.*"))
