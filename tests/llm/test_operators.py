"""The corpus operators on small made-up rows, against plain-Python versions of what they do."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ladderlake.llm import (binary_index, bitmaps, bpe, importance, jaccard_join, link_graph, mixing, repeats,
                            secret_scan, segmentation, weighted_sampling, wordhash)
from ladderlake.llm.components import components
from ladderlake.llm.lexicon import Lexicon, compile_lexicon

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string"


def table(spark, texts, sources=None):
    """Documents with one column whose name the operators use themselves."""
    rows = [(i, t, "en", sources[i] if sources else f"s{i % 3}", len(t or ""), "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng, n):
    return [rng.choice("stone river cloud ember maple quiet amber north field glass".split()) + str(rng.randrange(40))
            for _ in range(n)]


def corpus(seed=1):
    """Made-up texts: near copies, exact copies, short, empty and missing ones."""
    rng = random.Random(seed)
    base = [words(rng, rng.choice([3, 6, 12, 60, 200])) for _ in range(30)]
    edited = []
    for text in base[:20]:
        copy = list(text)
        copy[rng.randrange(len(copy))] = "changed"
        edited.append(copy)
    texts = [" ".join(t) for t in [*base, *edited, *base[:5]]]
    return [*texts, None, "", " \n ", "One", "one", "é ü", "x" * 3000]


def shingle_set(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_similar_documents_share_a_label(spark):
    texts = corpus()
    rows = jaccard_join.jaccard_classes(table(spark, texts)).collect()
    sets, label = [shingle_set(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    assert {r.id: r.n_shingles for r in rows} == {i: len(s) for i, s in enumerate(sets)}
    groups = {}
    for r in rows:
        groups.setdefault(r.id if r.label is None else ("label", r.label), []).append(r.id)
    assert sorted(sorted(g) for g in groups.values()) == sorted(
        [i for i in range(len(texts)) if label[i] == x] for x in set(label))


def test_one_of_each_similar_group_stays(spark):
    kept = jaccard_join.keep_one_each(table(spark, ["a b c", "A b C", None, "", "d", "e f"]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 5]
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    labels = {r.node: r.label for r in components(edges).collect()}
    assert len({labels[i] for i in range(41)}) == 1
    assert labels[100] == labels[101] != labels[0]


def test_size_estimates_stay_small_over_the_rounds_of_a_long_chain(spark, capsys):
    edges = spark.range(400).selectExpr("xxhash64(id) AS a", "xxhash64(id + 1) AS b")
    components(edges).explain("cost")
    printed = capsys.readouterr().out
    assert "sizeInBytes=" in printed
    assert "E+" not in printed and "EiB" not in printed  # how sizes beyond any real table are written


def test_repeated_passages_go_once(spark):
    rng = random.Random(4)
    passage = " ".join(words(rng, 30))
    texts = [f"{a} {passage} {b}" for a, b in ["ab", "cd", "ed"]] + ["y" * 350, None, "", passage, "é" * 120]
    rows = {r.id: r for r in repeats.remove_repeats(table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for j in range(len(body) - 99):
            if body[j:j + 100] in seen:
                gone[j:j + 100] = b"\1" * 100
            seen.add(body[j:j + 100])
        assert rows[i].kept == bytes(b for b, g in zip(body, gone) if not g)
        assert rows[i].n_removed == sum(gone)


@pytest.mark.parametrize("most", [repeats.PART, 7])
def test_removal_equals_a_plain_scan_where_contexts_overlap(spark, most):
    draw = random.Random(5)  # made-up letters around shared lines just under and over the limit
    letters = lambda n: "".join(draw.choices("abcdefgh é", k=n))
    lines = [letters(n) for n in (80, 95, 130)]
    texts = [letters(draw.randrange(60)) + draw.choice(lines) + draw.choice(["", "same end of a line"]) + letters(30)
             for _ in range(80)] + ["ab" * 150, "", None]
    seen, expected = set(), {}
    for i, value in enumerate(texts):
        body = (value or "").encode()
        gone = [False] * len(body)
        for at in range(len(body) - 99):
            if body[at:at + 100] in seen:
                gone[at:at + 100] = [True] * 100
            seen.add(body[at:at + 100])
        expected[i] = bytes(b for b, g in zip(body, gone) if not g)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.id: bytes(r.kept) for r in repeats.remove_repeats(docs, most=most).collect()} == expected


def test_strings_around_a_very_common_line_are_dealt_into_parts():
    line = "".join(random.Random(7).choices("abcdefgh", k=110))
    segment = [{"start": 0, "length": 112, "offset": 40, "deals": 8}]
    docs = pa.RecordBatch.from_pylist([{"row_key": i, "id": i, "text": f"{i}{line}", "parts": segment} for i in range(10, 90)])
    rows = [r for batch in repeats._cores(iter([docs])) for r in batch.to_pylist()]
    assert max(Counter(r["core"] for r in rows).values()) == 80
    assert max(Counter((r["core"], r["part"]) for r in rows).values()) <= 30


def test_only_segments_whose_anchors_occur_again_are_compared(spark):
    draw = random.Random(8)  # made-up letters
    letters = lambda n: "".join(draw.choices("abcdefgh", k=n))
    line = letters(300)
    docs = pa.RecordBatch.from_pylist([{"id": i, "row_key": i, "text": text}
                                       for i, text in enumerate([letters(9000), line, letters(9000), f"{line}."])])
    rows = spark.createDataFrame([(t,) for t in docs.column("text").to_pylist()], "text string")
    again = bitmaps.of_repeats(rows, repeats._anchors, 1000).value
    owners = Counter(r["id"] for batch in repeats._cut(iter([docs]), again) for r in batch.to_pylist())
    assert owners[1] > 5 and owners[0] + owners[2] < 50  # of about 900; a map lets a few others pass


def test_rows_that_repeat_exactly_count_as_one_document(spark):
    text = " ".join(words(random.Random(6), 40))
    docs = spark.createDataFrame([(1, text), (1, text), (2, f"{text} end")], "doc_id long, text string").coalesce(1)
    rows = sorted((r.id, bytes(r.kept).decode()) for r in repeats.remove_repeats(docs).collect())
    assert rows == [(1, text), (1, text), (2, " end")]


def test_maximal_repeats_hold_all_occurrences():
    found = repeats.maximal_repeats([b"xabcdy", b"zabcdw", b"qabcv"], 3)
    assert sorted((n, sorted(p)) for n, p in found) == [(3, [(0, 1), (1, 1), (2, 1)]), (4, [(0, 1), (1, 1)])]


def test_lexicon_finds_exactly_its_words():
    entries = {w.encode(): [i, i + 1] for i, w in enumerate(["a", "an", "ants", "pants", "é", "z"])}
    held = Lexicon(compile_lexicon(entries).tobytes()).find([*entries, b"ant", b"", b"antsy", b"q"])
    assert held == [np.array(v, "<u4").tobytes() for v in entries.values()] + [None] * 4


def test_encoding_agrees_with_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = [*corpus(), "Don't 'SUPER ½ ² <|endoftext|>a<|ENDOFTEXT|>", "ΟΔΟΣ ǅ İ", "日本 한국 ไทย 😀 x", "a" * 20000]
    rows = {r.doc_id: r for r in bpe.encode(table(spark, texts), path).collect()}
    coder = bpe.WordBpe(open(path, encoding="utf-8").read())
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert coder.decode(rows[i].ids) == library.decode(ids, skip_special_tokens=False)


def test_secrets_spread_over_owners_are_no_live_finds(spark):
    # made up for the test: no real credentials
    shared, own = "Zx81Kq" * 4, "Pw93Lm" * 4
    texts = [f"see {shared}", f"use {shared}", f"é {own}", "password = hunter2hunter2", "AKIA" + "A1" * 8, "token: abc", None]
    docs = table(spark, texts + [f"copy {shared}"] * 8, [f"s{i}" for i in range(15)])
    rows = {r.id: r for r in secret_scan.find_spans(docs, "text", "source", "doc_id")
            .withColumn("shown", secret_scan.spans_text(F.col("spans"))).collect()}
    assert [rows[i].shown for i in range(7)] == ["", "", "owned:2:26", "assign:0:25", "access:0:20", "", ""]
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert clean[2] == "é [SECRET]" and clean[3] == "[SECRET]" and clean[0] == texts[0] and clean[6] is None


def test_a_copied_credential_stays_secret_and_a_common_example_does_not(spark):
    # made up for the test: no real credentials
    copied, example = "q7Rk2vX9mW4tLz8Pb3Hd", "Jx5Gw8Nq2Zk7Vf4Tc9Yb"
    plain = ["covid-19-vaccination-rates", "docs/chapter2/introduction-to-rivers", "order-2024-000123456789"]
    texts = [f"use {copied}", f"use {copied}", *plain, *[f"{i} {example}" for i in range(150)]]
    docs = table(spark, texts, ["a", "b"] + ["hot"] * (len(texts) - 2))
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert clean == dict(enumerate(["use [SECRET]"] * 2 + texts[2:]))


def test_mix_reaches_source_targets(spark):
    rng = random.Random(2)
    texts = [" ".join(words(rng, rng.randrange(1, 40))) for _ in range(300)] + [None, ""]
    sources = [rng.choice(["a", "a", "a", "b", None]) for _ in texts]
    docs = table(spark, texts, sources)
    sizes = {s: sum(len((t or "").split()) for t, o in zip(texts, sources) if o == s) for s in ["a", "b", None]}
    targets = mixing.source_targets(sizes, [3, 1, 2], Fraction(3, 2), 2)
    taken = {}
    for r in mixing.mix(docs, [3, 1, 2], Fraction(3, 2), 2).collect():
        taken[r.source] = taken.get(r.source, 0) + len((r.text or "").split())
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 40


def test_flow_prefers_less_repetition():
    assert mixing.route([10, 10], [[0], [0, 1]], [10, 10], 2) == [10, 10]
    assert mixing.route([10, 10], [[0], [0, 1]], [0, 30], 2) == [0, 20]


def test_distrust_runs_to_hosts_that_link_to_blocked_ones(spark):
    rules = [link_graph.Rule("allow", "good.org", "/"), link_graph.Rule("block", "bad.net", "/")]
    pages = spark.createDataFrame([
        (1, "http://Good.org/x?q", '<a href="http://friend.com/">'), (2, "http://bad.net/", None),
        (3, "http://fan.com/a#b", "<a href='//bad.net/z'>"), (4, "http://friend.com", ""), (5, None, None), (6, "no address", "")],
        "page_id long, url string, html string")
    rows = {r.page_id: r for r in link_graph.judge(pages, rules).collect()}
    assert [rows[i].verdict for i in range(1, 7)] == ["allow", "block", "block", "allow", "allow", "allow"]
    assert (rows[1].host, rows[1].path, rows[1].rule) == ("good.org", "/x", "good.org/")
    assert (rows[5].host, rows[5].path, rows[4].path) == ("", "", "")


def test_trust_and_distrust_reach_the_ends_of_long_chains(spark):
    # a made-up chain of hosts, each linking to the next, from an allowed to a blocked one
    hosts = ["good.org", *(f"h{i}.com" for i in range(15)), "bad.net"]
    rules = [link_graph.Rule("allow", "good.org", "/"), link_graph.Rule("block", "bad.net", "/")]
    ahead = dict(zip(hosts, hosts[1:])) | {"far.com": "h0.com"}
    pages = spark.createDataFrame([(i, f"http://{h}/", f'<a href="http://{ahead.get(h, h)}/">')
                                   for i, h in enumerate([*hosts, "far.com", "alone.com"])],
                                  "page_id long, url string, html string")
    rows = {r.host: r for r in link_graph.judge(pages, rules).collect()}
    for i in range(15):
        own = rows[f"h{i}.com"]
        assert own.trust == pytest.approx(0.5 ** (i + 2), rel=1e-3)
        assert own.distrust == pytest.approx(0.5 ** (16 - i), rel=1e-3)
        assert own.verdict == ("block" if i > 7 else "allow")
    assert (rows["far.com"].verdict, rows["alone.com"].verdict) == ("block", "allow")
    assert rows["far.com"].distrust == pytest.approx(0.5 ** 18, rel=1e-3)  # h0.com's goes to both that link to it


def test_fingerprints_agree_as_often_as_the_weights_overlap(spark):
    rng = random.Random(3)
    a = words(rng, 300)
    b = a[:200] + words(random.Random(9), 100)
    count = lambda t: {w: t.count(w) for w in set(t)}
    x, y = count(a), count(b)
    both = {*x, *y}
    exact = sum(min(x.get(w, 0), y.get(w, 0)) for w in both) / sum(max(x.get(w, 0), y.get(w, 0)) for w in both)
    rows = {r.doc_id: r.samples for r in weighted_sampling.fingerprints(
        table(spark, [" ".join(a), " ".join(b), " ".join(reversed(a)), None]), "doc_id", "text").collect()}
    assert 3 not in rows and rows[0] == rows[2]
    assert abs(np.mean([p == q for p, q in zip(rows[0], rows[1])]) - exact) < 0.2


def test_texts_that_share_only_a_common_line_stay_apart(spark):
    line = "one two three four five six seven eight nine ten eleven twelve"
    texts = [f"{line} {' '.join(f'own{i}x{j}' for j in range(3))}" for i in range(60)] + [f"{line} last", f"{line} end"]
    labels = {r.id: r.label for r in jaccard_join.jaccard_classes(table(spark, texts)).collect()}
    assert len({labels[i] for i in range(60)}) == 60
    assert labels[60] == labels[61]


def test_a_group_of_near_copies_costs_less_than_all_its_pairs(spark, monkeypatch):
    """Made-up texts: half have one word of their own, half have four, are shorter and resemble only the first half."""
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(f"own{n}{w}" if i in ([20, 60, 100, 140] if n % 2 else [20]) else w
                      for i, w in enumerate(base[:198 if n % 2 else 200])) for n in range(120)]
    compared, linked = [], jaccard_join._linked

    def counted(pairs, sets, percent, kind):
        if kind is np.uint16:  # each pair passes here first
            compared.append(pairs.count())
            assert sum(compared) < len(texts) ** 2 / 2 / 3
        return linked(pairs, sets, percent, kind)

    monkeypatch.setattr(jaccard_join, "_linked", counted)
    labels = {r.label for r in jaccard_join.jaccard_classes(table(spark, texts)).collect()}
    assert len(labels) == 1 and compared


def test_hashing_words_takes_little_memory_beside_its_texts():
    batch = pa.RecordBatch.from_pydict({"text": ["stone river cloud " * 50] * 5000})
    tracemalloc.start()
    n = sum(len(wordhash.word_hashes(data, offsets)[0]) for _, data, offsets in wordhash.chunks(batch, "text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 150 * 5000
    assert peak < 30_000_000


def test_nearest_vectors(spark):
    rng = np.random.RandomState(1)
    x = rng.normal(size=(400, 16)) * rng.uniform(0.5, 2, size=(400, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (420, [0.0] * 16), (440, [float("nan")] * 16)]
    found = binary_index.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", 5)
    hits = 0
    for r in found.collect():
        products = x @ x[r.query_id]
        products[r.query_id] = -np.inf
        assert r.score == pytest.approx(products[r.id])
        hits += r.id in np.argsort(-products)[:5]
    assert hits >= 0.9 * 100


def test_quality_sample_tells_good_from_bad(spark):
    rng = random.Random(5)
    texts = [" ".join(words(rng, 60)) if i % 3 else " ".join(w + "***" for w in words(rng, 60)) for i in range(300)]
    labels = spark.createDataFrame([(i, bool(i % 3)) for i in range(150)], "doc_id long, good boolean")
    rows = importance.select(table(spark, [*texts, None]), labels).collect()
    right = [r.kept == bool(r.id % 3) for r in rows if 150 <= r.id < 300]
    assert np.mean(right) > 0.95


def test_languages_of_unseen_texts(spark):
    # made-up sentences in two languages
    english = "the river and the stone are with the people of this town"
    german = "der fluss und der stein sind mit den menschen dieser stadt"
    keys = segmentation.vocabulary_keys(["▁the", "er", "and", "und", "ch", "th", "ing", "sch"])
    known = spark.createDataFrame([(english, "en"), (german, "de")], "text string, lang string")
    langs, chances = segmentation.train(known, keys)
    docs = table(spark, ["the stone and the town", "der stein und die stadt", None, "123 !", "the " * 5000, "the" * 3000]).drop("lang")
    rows = {r.doc_id: r.lang_pred for r in segmentation.identify(docs, langs, chances, keys).collect()}
    assert rows == {0: "en", 1: "de", 2: "und", 3: "und", 4: "en", 5: "en"}


def test_scores_sum_all_segmentations_over_the_whole_vocabulary(spark):
    # made-up words, with pieces of up to 30 bytes
    long = "abcdefghijklmnopqrstuvwxyzabcd"
    pieces = {"ab", "abcde", "government", "governments", long, *map(chr, range(128))}
    known = {"x": f"government abcde {long}", "y": "govern ment abcdef governed mental"}
    text = f"governments {long} {long}governments{long}"  # the last word is longer than any piece

    def chance(lang):
        fits = Counter(w[i:j] for w in known[lang].split() for i in range(len(w)) for j in range(i + 1, len(w) + 1))
        own = {p: fits[p] + 0.1 for p in {p.lower() for p in pieces}}
        total = sum(own.values()) + 0.1 * 128  # the bytes beyond ASCII
        product = 1.0
        for word in text.split():
            ways = [1.0]
            for end in range(1, len(word) + 1):
                ways.append(sum(ways[i] * own.get(word[i:end], 0) / total for i in range(end)))
            product *= ways[-1]
        return product

    keys = segmentation.vocabulary_keys(sorted(pieces))
    langs, chances = segmentation.train(spark.createDataFrame([(t, k) for k, t in known.items()], "text string, lang string"), keys)
    row = segmentation.identify(table(spark, [text]).drop("lang"), langs, chances, keys).first()
    x, y = chance("x"), chance("y")
    assert (row.lang_pred, row.score) == ("x", pytest.approx(x / (x + y), rel=1e-9))
    assert 1 - row.score == pytest.approx(y / (x + y), rel=1e-3)


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [jaccard_join.keep_one_each(none), repeats.remove_repeats(none), bpe.encode(none, path), secret_scan.redact(none),
               mixing.mix(none, [1], Fraction(1), 2), importance.keep_good(none, labels),
               link_graph.judge(none.select("doc_id", "text", F.col("text").alias("url")), [], "url", "text", "doc_id"),
               weighted_sampling.fingerprints(none, "doc_id", "text")]
    assert [r.count() for r in results] == [0] * len(results)


def test_stages_keep_columns_with_any_name(spark):
    """Names that the operators use themselves pass through with their values."""
    names = ["row_key", "size", "pattern", "pick", "copies", "below", "filler", "label", "spans", "row", "clean", "kept"]
    rng = random.Random(7)
    texts = [" ".join(words(rng, 40)) for _ in range(12)] + ["password = hunter2hunter2 " + "w " * 9, None, ""]  # a made-up password
    rows = [(i, t, f"s{i % 2}", *[f"{n} {i}" for n in names]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    labels = spark.createDataFrame([(i, True) for i in range(len(texts))], "doc_id long, good boolean")
    for stage in (lambda d: importance.keep_good(d, labels), jaccard_join.keep_one_each, secret_scan.redact,
                  lambda d: mixing.mix(d, [1], Fraction(3, 2), 2)):
        found = stage(docs)
        assert found.columns == docs.columns
        found = found.collect()
        assert found
        for r in found:
            assert tuple(r)[2:] == rows[r.doc_id][2:]


def test_a_document_of_several_sources_counts_for_one_of_them_at_a_time(spark):
    """Source a holds 100 words and b 60 of them. Both together want 80% of 160 words, so some are taken twice."""
    rows = [(i, "word " * 10, sources) for i, sources in enumerate([["a"]] * 4 + [["a", "b"]] * 4 + [["b", "a", "b"]] * 2 + [[], None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source array<string>")
    taken = Counter(r.doc_id for r in mixing.mix(docs, [1], Fraction(4, 5), 2).collect())
    assert max(taken) < 10 and max(taken.values()) == 2
    assert abs(10 * sum(taken.values()) - 128) <= 10


def test_documents_without_words_stay_within_the_limit(spark):
    docs = spark.createDataFrame([(i, "a b" if i % 3 else "", "s") for i in range(30)], "doc_id long, text string, source string")
    taken = Counter(r.doc_id for r in mixing.mix(docs, [1], Fraction(2), 2).collect())
    assert max(taken.values()) == 2
