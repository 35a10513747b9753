"""Fingerprint links, the trie of turns and token alignment, against plain-Python versions, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from ladderlake.llm import alignment, simhash, turn_trie
from ladderlake.llm.bpe import byte_letters

ODD_TEXTS = [None, "", " ", "  a  b\n\n c\t d  ", "x▁y", "<|endoftext|> <s> é 日本語のテキスト", "a" * 500 + " " * 300 + "b",
             "\x00\x1c \x1d q", "１２３ 123456789012", "same words here", "same words here", "One two", " tail \n"]


def plain_fingerprint(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(own[i:i + 4]) for i in range(max(1, len(own) - 3))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, radius=4):
    """The smallest place that each fingerprint reaches over near ones."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            low = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= radius)
            changed |= low < label[i]
            label[i] = min(low, label[i])
    return label


def test_fingerprints_equal_a_plain_count():
    rng = random.Random(3)
    texts = [*ODD_TEXTS, " ".join(rng.choices(["Ab", "cd", "é", "x1"], k=900))]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("part", [simhash.PART, 5])
def test_near_fingerprints_are_connected(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)  # small parts: every cell is dealt out
    rng = random.Random(part)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(160):  # chains of fingerprints that drift away from each other, within and just beyond the radius
        prints.append(prints[rng.randrange(len(prints))] ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 4, 5]))))
    signed = [p - 2 ** 64 if p >> 63 else p for p in prints]
    found = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4).collect()
    place = {p: i for i, p in reversed(list(enumerate(signed)))}
    labels = simhash.joined(np.arange(len(prints)), np.array([place[r.a] for r in found]), np.array([place[r.b] for r in found]))
    assert labels[[place[p] for p in signed]].tolist() == smallest_reachable(prints)


@pytest.mark.parametrize("radius", [0, 3, 4, 6])
def test_block_count_leaves_equal_blocks(radius):
    for prints in (0, 10**5, 10**8, 10**11):
        assert simhash.block_count(prints, radius) > radius


def test_near_duplicates_of_odd_documents(spark):
    base = " ".join(f"w{i % 37}" for i in range(300))
    texts = [*ODD_TEXTS, base, base + " more", base]
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = smallest_reachable([plain_fingerprint(t) for t in texts])
    assert {r.id: r.component_id for r in rows} == dict(enumerate(expected))
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_trie(conversations):
    members, below, totals = defaultdict(list), defaultdict(list), {}
    for c, own in conversations.items():
        for d in range(len(own) + 1):
            members[tuple(own[:d])].append(c)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        totals[node] = (sum(totals[k][0] for k in below[node]) or 1, own + sum(totals[k][1] for k in below[node]))
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return {(min(own), len(node)): (min(members[node[:-1]]) if node else None, len(own), len(below[node]), *totals[node],
                                    hashlib.sha256(ends(node).encode()).hexdigest()) for node, own in members.items()}


def test_trie_equals_a_plain_one(spark):
    rng = random.Random(8)  # made-up turns: few different ones, so that many conversations start alike
    rows = []
    for c in range(60):
        start = rng.randrange(3)
        for turn in range(rng.choice([1, 2, 5, 9, 70])):
            rows.append((c, turn, rng.choice(["user", "user", None]), "xyz" * start if turn < 40 else rng.choice(["", None, "é"])))
    rows += [(3, None, "user", "first"), (3, 0, "user", "tie"), (3, 0, "user", "tie"), (None, 1, "user", "nobody's")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in [*range(60), 99, 5000]], "conv_id long")  # two without turns
    conversations = {c: [] for c in [*range(60), 99, 5000]}
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None),
                                      key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations[c].append((role or "", text or ""))
    found = turn_trie.prefix_trie(turn_trie.numbered(table), ids).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == plain_trie(conversations)
    assert len(found) == len({(r.conv_id, r.depth) for r in found})


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_trie.prefix_trie(turn_trie.numbered(none), none).count() == 0


def tokenizer_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(texts):
    """Groups of (A ids, B ids) per text, from whole texts, one token after the other."""
    a = Tokenizer.from_file(tokenizer_files()[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_files()[1])
    byte_of = {c: i for i, c in enumerate(byte_letters())}
    of_a = lambda i: bytes(byte_of[c] for c in a.id_to_token(i))
    of_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    for text in texts:
        groups, whole = [], f" {text or ''}"
        left, right = a.encode(whole, add_special_tokens=False).ids, b.encode(text or "")
        if text and b"".join(map(of_a, left)) == b"".join(map(of_b, right)) == whole.encode():
            ends = lambda ids, of: np.cumsum([len(of(i)) for i in ids]).tolist()
            ends_a, ends_b = ends(left, of_a), ends(right, of_b)
            low = 0
            for cut in sorted(set(ends_a) & set(ends_b)):
                groups.append(([i for i, e in zip(left, ends_a) if low < e <= cut],
                               [i for i, e in zip(right, ends_b) if low < e <= cut]))
                low = cut
        yield groups


@pytest.mark.parametrize("frequent", [0, 60, alignment.FREQUENT])
def test_alignment_equals_a_plain_one(spark, frequent):
    rng = random.Random(2)
    texts = ODD_TEXTS + [" ".join(rng.choices(["tokenization", "naïve", "foo_bar", "3.14159", "\n", "Überzug,"], k=20)) for _ in range(30)]
    groups = list(plain_groups(texts))
    links = [[(i, j) for a, b in own for i in a for j in b] for own in groups]
    counts = Counter(pair for own in links for pair in set(own))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    written = [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own) for own in groups]
    expected = {i: (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(pairs),
                    sum(counts[p] == highest[p[0]] for p in pairs), sum(counts[p] for p in pairs),
                    hashlib.sha256(text.encode()).hexdigest() if own else "")
                for i, (own, pairs, text) in enumerate(zip(groups, links, written))}
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    found = alignment.align(docs, *tokenizer_files(), frequent=frequent).collect()
    assert {r.id: tuple(r)[1:] for r in found} == expected


def test_alignment_keeps_texts_that_end_in_one_space(spark):
    texts = ["word ", "two words ", "é\t ", "日本 "]
    expected = [(sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own)) for own in plain_groups(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = alignment.align(docs, *tokenizer_files()).orderBy("id").collect()
    assert [(r.n_a, r.n_b, r.n_groups) for r in found] == expected
    assert all(r.n_a for r in found)


def test_alignment_of_nothing(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *tokenizer_files()).count() == 0
