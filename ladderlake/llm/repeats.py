"""Removal of long repeated passages, found as maximal repeats of a suffix array.

A byte goes if a string of ``LEAST`` bytes that covers it also starts earlier in the corpus.
To compare only what can match, each such string is assigned to an anchor: the k-gram with the
smallest hash inside it. Equal strings have equal anchors at equal offsets. Strings with one
anchor overlap and form a segment of under ``2 * LEAST`` bytes.

Most anchors occur once. So bare anchors are compared first, as 32-bit remainders, and leave a bit
map of those that occur again; only segments whose anchor hits the map are shuffled.

Segments that repeat whole are settled by their hash. Where different segments share an
anchor, one copy of each is compared with those that also share ``LEAST - CLASS + 1`` bytes around
it, as all strings with the anchor at neighbouring offsets do. There a suffix array is scanned with
a stack for its intervals of common prefixes; an interval whose occurrences differ in the byte
before them is a maximal repeat, reported with all its occurrences. All but the first of them go.
Where very many segments share an anchor, they are dealt into parts that are scanned apart; the
first places of each string in the parts then meet, and all but the first of these go too.

Defined results: a null text is an empty one; exactly repeated rows count as one document and
share its result; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ladderlake.llm.bitmaps import hits, of_repeats
from ladderlake.llm.common import row_key
from ladderlake.llm.wordhash import BASE, INVERSE, chunks, mixed, powers
from ladderlake.session import cut_lineage

LEAST = 100
GRAM = 36
#: So many neighbouring offsets of the anchor are compared together.
CLASS = 13
#: About so many segments with one anchor are compared in one scan.
PART = 20_000
#: Equal segments in about so many bytes of text are put together before they are shuffled.
SLAB = 32_000_000
#: About so many bytes of text have one segment.
SPACING = 20
_values = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def maximal_repeats(strings: list[bytes], least: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """(length, [(string, offset), ...]) of every maximal repeat of at least ``least`` bytes."""
    places = sorted(((i, j) for i, s in enumerate(strings) for j in range(len(s) - least + 1)),
                    key=lambda p: strings[p[0]][p[1]:])
    found, stack = [], []  # open intervals: [common length, first place, bytes before, or None if they differ]
    before = lambda p: strings[p[0]][p[1] - 1] if p[1] else ("start", p)
    for at in range(1, len(places) + 1):
        common = 0
        if at < len(places):
            (a, i), (b, j) = places[at - 1], places[at]
            x, y = strings[a][i:], strings[b][j:]
            if x[:least] == y[:least]:
                common = next((n for n in range(least, min(len(x), len(y))) if x[n] != y[n]), min(len(x), len(y)))
        first, left = at - 1, before(places[at - 1])
        while stack and stack[-1][0] > common:
            length, first, own = stack.pop()
            left = own if own == left else None
            if left is None:
                found.append((length, places[first:at]))
        if common and stack and stack[-1][0] == common:
            stack[-1][2] = stack[-1][2] if stack[-1][2] == left else None
        elif common:
            stack.append([common, first, left])
    return found


def _segments(data: np.ndarray):
    """(start, length, segment hash, anchor hash, anchor's offset) arrays of one text's segments."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_values[data] * powers(BASE, n), out=sums[1:])
    back = powers(INVERSE, n + 1)
    part = lambda a, b: mixed((sums[b] - sums[a]) * back[a])
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * back[:n - GRAM + 1])
    span = LEAST - GRAM + 1
    low, width = np.arange(len(grams)), 1  # the leftmost smallest k-gram of each stretch
    while width < span:
        step = min(width, span - width)
        a, b = low[:len(low) - step], low[step:]
        low = np.where(grams[b] < grams[a], b, a)
        width += step
    start = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    end = np.append(start[1:], len(low)) - 1 + LEAST
    return start, end - start, part(start, end) ^ mixed((end - start).astype(np.uint64)), grams[low[start]], low[start] - start


def _slab(docs: pa.Table, owner: np.ndarray, segments: list[np.ndarray]) -> pa.RecordBatch:
    """One row per distinct segment of some documents: its first place, and all others as a list."""
    start, length, own, anchor, offset = segments
    rank = np.empty(len(docs), np.int64)
    rank[pc.sort_indices(docs, [("id", "ascending"), ("row_key", "ascending")], null_placement="at_start")] = np.arange(len(docs))
    order = np.lexsort((start, rank[owner], own))
    heads = np.concatenate([[True], own[order][1:] != own[order][:-1]])
    first, rest = order[heads], order[~heads]
    keys, group = docs["row_key"].to_numpy(), np.cumsum(heads)[~heads] - 1
    apart = (keys[owner[rest]] != keys[owner[first[group]]]) | (start[rest] != start[first[group]])
    rest, group = rest[apart], group[apart]  # a repeated row's first place is the same place
    counts = np.bincount(group, minlength=len(first))
    others = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(counts)), pa.int32()),
        pa.StructArray.from_arrays([docs["row_key"].combine_chunks().take(pa.array(owner[rest])), pa.array(start[rest])], ["row_key", "start"]))
    by_document = np.argsort(first)  # neighbours share their document, which packs well
    first, others = first[by_document], others.take(pa.array(by_document))
    held = docs.take(pa.array(owner[first])).combine_chunks()
    return pa.RecordBatch.from_arrays(
        [held["id"].combine_chunks(), held["row_key"].combine_chunks(), pa.array(start[first]),
         pa.array(length[first]), pa.array(offset[first]), pa.array(own[first].view(np.int64)),
         pa.array(anchor[first].view(np.int64)), others],
        names=["id", "row_key", "start", "length", "offset", "segment", "anchor", "others"])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The anchors of all segments, spread evenly: as smallest hashes they are small numbers."""
    for batch in batches:
        for _, data, offsets in chunks(batch, "text"):
            for i in np.flatnonzero(np.diff(offsets) >= LEAST).tolist():
                yield mixed(_segments(data[offsets[i]:offsets[i + 1]])[3])


def _cut(batches: Iterator[pa.RecordBatch], again: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The segments whose anchors hit the map ``again``, by slabs of text."""
    docs, owners, found, held, size = [], [], [], 0, 0
    for batch in batches:
        for part, data, offsets in chunks(batch, "text"):
            for i in np.flatnonzero(np.diff(offsets) >= LEAST).tolist():
                segments = _segments(data[offsets[i]:offsets[i + 1]])
                kept = hits(again, mixed(segments[3]))
                if kept.any():
                    found.append([c[kept] for c in segments])
                    owners.append(np.full(len(found[-1][0]), held + i))
            docs.append(part.select(["id", "row_key"]))
            held, size = held + len(part), size + len(data)
            if found and size >= SLAB:
                yield _slab(pa.Table.from_batches(docs), np.concatenate(owners), [np.concatenate(c) for c in zip(*found)])
                docs, owners, found, held, size = [], [], [], 0, 0
    if found:
        yield _slab(pa.Table.from_batches(docs), np.concatenate(owners), [np.concatenate(c) for c in zip(*found)])


def _cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of segments, keyed by the core that all strings of one class of offsets hold.

    Those of anchors with several ``deals`` are dealt into parts 1 to ``deals``, others are in part 0.
    """
    seen = set()  # repeated rows stand once
    for batch in batches:
        out = []
        for row_key, at, text, parts in zip(*(batch.column(c) for c in ("row_key", "id", "text", "parts"))):
            if row_key.as_py() in seen:
                continue
            seen.add(row_key.as_py())
            body = text.as_py().encode()
            for p in parts.as_py():
                begin, last, gram = p["start"], p["start"] + p["length"] - LEAST, p["start"] + p["offset"]
                for lowest in range(0, LEAST - GRAM + 1, CLASS):
                    a, b = max(begin, gram - lowest - CLASS + 1), min(last, gram - lowest)
                    if a <= b:
                        core = body[gram - lowest:gram - lowest - CLASS + 1 + LEAST]
                        key = hashlib.blake2b(core, digest_size=8, salt=bytes([lowest])).digest()
                        part = 1 + hash((row_key.as_py(), a)) % p["deals"] if p["deals"] > 1 else 0
                        out.append((at.as_py(), row_key.as_py(), a, part, int.from_bytes(key, "little", signed=True), body[a:b + LEAST]))
        columns = list(zip(*out)) or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, [batch.schema.field("id").type, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()])],
            names=["id", "row_key", "start", "part", "core", "string"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches that repeat among the strings of one core and part; rows come sorted by these and place.

    If the core has other parts, also the first place of each string in this one, with its hash.
    """
    kind = pa.null()

    def rows():
        nonlocal kind
        for batch in batches:
            kind = batch.schema.field("id").type
            yield from zip(*(batch.column(c).to_pylist() for c in ("core", "part", "row_key", "start", "string", "id")))

    out = []
    for (_, part), group in groupby(rows(), itemgetter(0, 1)):
        group = list({r[2:4]: r for r in group}.values())
        if len(group) > 1:
            for length, places in maximal_repeats([r[4] for r in group], LEAST):
                out += [(group[i][2], group[i][3] + offset, length, None, None) for i, offset in sorted(places)[1:]]
        if part:
            firsts = {}
            for _, _, row_key, start, string, at in group:
                for i in range(len(string) - LEAST + 1):
                    firsts.setdefault(string[i:i + LEAST], (row_key, start + i, LEAST, at))
            out += [(*place, hashlib.blake2b(string, digest_size=16).digest()) for string, place in firsts.items()]
        if len(out) > 10_000:
            yield _spans(out, kind)
            out = []
    if out:
        yield _spans(out, kind)


def _spans(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64(), pa.int64(), pa.int64(), kind, pa.binary()])],
        names=["row_key", "start", "length", "id", "string"])


def repeated_spans(docs: DataFrame, most: int = PART) -> DataFrame:
    """(row_key, start, length) stretches to remove from (id, row_key, text) documents.

    About ``most`` segments with one anchor are compared in one scan.
    """
    kind = docs.schema["id"].dataType.simpleString()
    place = F.struct("id", "row_key", "start")
    anchor, segment = Window.partitionBy("anchor"), Window.partitionBy("anchor", "segment")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    twice = of_repeats(docs.select("text"), _anchors, size // SPACING)
    segments = docs.mapInArrow(lambda batches: _cut(batches, twice.value), f"id {kind}, row_key long, start long, length long, offset long, segment long, "
                                     "anchor long, others array<struct<row_key: long, start: long>>")
    again = cut_lineage(
        segments.withColumn("n", F.count("*").over(anchor))
        .withColumn("mixed", F.min("segment").over(anchor) < F.max("segment").over(anchor))
        .where("n > 1 OR size(others) > 0")
        .withColumn("is_first", place == F.min(place).over(segment))
        .withColumn("deals", F.ceil(F.col("n") / most)).drop("n", "anchor", "segment"))
    own = F.when(~F.col("is_first"), F.array(F.struct("row_key", "start"))).otherwise(F.expr("slice(others, 1, 0)"))
    whole = again.select("length", F.explode(F.concat("others", own)).alias("p")).select("p.row_key", "p.start", "length")

    def compared(segments: DataFrame) -> DataFrame:
        needed = segments.groupBy("row_key").agg(F.collect_list(F.struct("start", "length", "offset", "deals")).alias("parts"))
        return (docs.repartition("row_key").join(needed, "row_key")
                .mapInArrow(_cores, f"id {kind}, row_key long, start long, part long, core long, string binary")
                .repartition("core", "part").sortWithinPartitions("core", "part", "id", "row_key", "start")
                .mapInArrow(_compare, f"row_key long, start long, length long, id {kind}, string binary"))

    differing = again.where("mixed AND is_first")
    # a document's stretches from within the parts, and the first places of one string in each part
    dealt = (compared(differing.where("deals > 1")).groupBy("string", F.expr("if(string IS NULL, row_key, NULL)"))
             .agg(F.min(place).alias("first"), F.collect_list(F.struct("id", "row_key", "start", "length")).alias("places")))
    later = lambda p: F.col("string").isNull() | (F.struct(p["id"], p["row_key"], p["start"]) != F.col("first"))
    return (whole.union(compared(differing.where("deals = 1")).select("row_key", "start", "length"))
            .union(dealt.select(F.explode(F.filter("places", later)).alias("p")).select("p.row_key", "p.start", "p.length")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", most: int = PART) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256, kept) per document; ``kept`` is what stays."""
    keyed = docs.select(F.col(id_col).alias("id"), row_key(id_col, text).alias("row_key"),
                        F.coalesce(text, F.lit("")).alias("text"))
    spans = (repeated_spans(keyed, most).groupBy("row_key")
             .agg(F.collect_set(F.struct("start", "length")).alias("spans")))

    def remove(batches):
        for batch in batches:
            out = []
            for value, cuts in zip(batch.column("text"), batch.column("spans")):
                body = np.frombuffer(value.as_py().encode(), np.uint8)
                change = np.zeros(len(body) + 1, np.int64)
                for cut in cuts.as_py() or []:
                    change[cut["start"]] += 1
                    change[cut["start"] + cut["length"]] -= 1
                gone = np.cumsum(change)[:-1] > 0
                kept = body[~gone].tobytes()
                out.append((len(body), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                            hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array([r[i] for r in out], k) for i, k in enumerate(kinds))],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return keyed.repartition("row_key").join(spans, "row_key", "left").mapInArrow(
        remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
