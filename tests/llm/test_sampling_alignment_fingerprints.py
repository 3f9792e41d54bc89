"""Resampling, token alignment and SimHash components against brute force. All texts are made up."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
import xxhash
import zstandard

from mailsift.llm import alignment, resampling, simhash
from mailsift.llm.components import connected_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Columns beside key and text have names that the operators use within.
ODD = "doc_id long, text string, score double, rank string, first int, block string"


def odd_table(spark, texts, keys=None):
    keys = range(len(texts)) if keys is None else keys
    return spark.createDataFrame([(k, t, 0.5, "x", 1, None) for k, t in zip(keys, texts)], ODD)


def random_texts(seed: int, parts: list[str], count: int, longest: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(longest))) for _ in range(count)]


# Resampling


def runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, longest):
    texts = random_texts(1, ["Apple ", "pear-", "Été ", "x9 ", " ", "漢字", "w" * 70 + " ", "plum, "], 300, 60) + [None, "", "a"]
    texts += texts[:40]
    target = ["apple pear apple", "plum x9 漢字", None]
    got = resampling.resample(odd_table(spark, texts), odd_table(spark, target), percent=10, longest_run=longest).collect()

    def bucket(run):
        return zlib.crc32(run.encode()) % 10_000

    s, t = (collections.Counter(bucket(run) for text in table for run in runs(text, longest)[1]) for table in (texts, target))
    all_s, all_t = sum(s.values()), sum(t.values())
    expected, eligible = {}, []
    for key, text in enumerate(texts):
        n, own = runs(text, longest)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in map(bucket, own)]
        weight = sum(gains) // len(gains) if gains else 0
        share = (int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected[key] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None]
        if n >= 20:
            eligible.append(key)
    drawn = sorted(eligible, key=lambda k: (-expected[k][2], k))[: 10 * len(eligible) // 100]
    assert len(drawn) > 10
    for rank, key in enumerate(drawn, 1):
        expected[key][3] = rank
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == expected


def test_resampling_draws_rows_with_null_and_repeated_keys(spark):
    texts = ["one two three four"] * 40
    got = resampling.resample(odd_table(spark, texts, [None] * 20 + [7] * 20), odd_table(spark, []), percent=50, least_words=4).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 21))
    assert len({(r.doc_id, r["rank"] is None) for r in got}) == 2
    assert resampling.resample(odd_table(spark, []), odd_table(spark, texts), percent=10).count() == 0


# Token alignment


@pytest.fixture(scope="module")
def models():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]
    return [(end - len(token), end) for token, end in zip(tokens, ends)]


def test_alignment_equals_brute_force(spark, models):
    byte_library = tokenizers.Tokenizer.from_file(models[0])
    byte_library.encode_special_tokens = True
    piece_library = sentencepiece.SentencePieceProcessor(model_file=models[1])
    shown = alignment._byte_of_character()
    texts = random_texts(2, [" ", "  ", "the", "Tokenization", "é", "漢", "\n", "😀", ".", "'s", "1234", "<s>", "<|endoftext|>", "ing"], 150, 25)
    texts += ["", None, "a ▁ b", texts[5]]
    expected, counts = [], collections.Counter()
    for text in texts:
        a = byte_library.encode(f" {text or ''}", add_special_tokens=False)
        b = piece_library.encode(text or "")
        pieces = [bytes([int(p[3:5], 16)]) if piece_library.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [piece_library.id_to_piece(i)]]
        spans_a, spans_b = spans([bytes(shown[c] for c in token) for token in a.tokens]), spans(pieces)
        if not text or b"".join(pieces) != f" {text}".encode():
            expected.append((0, 0, 0, [], ""))
            continue
        links = [(i, j) for i, (s, e) in zip(a.ids, spans_a) for j, (u, v) in zip(b, spans_b) if s < v and u < e]
        groups, start = [], 0
        for end in sorted({e for _, e in spans_a} & {e for _, e in spans_b}):
            sides = ([str(i) for i, (_, e) in zip(ids, own) if start < e <= end] for ids, own in ((a.ids, spans_a), (b, spans_b)))
            groups.append("|".join(map(",".join, sides)))
            start = end
        counts.update(links)
        expected.append((len(a.ids), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    got = alignment.alignment_report(odd_table(spark, texts), *models).orderBy("doc_id").collect()
    for row, (n_a, n_b, n_groups, links, digest) in zip(got, expected, strict=True):
        best = sum(counts[pair] == most[pair[1]] for pair in links)
        assert tuple(row)[1:] == (n_a, n_b, n_groups, len(links), digest, best, sum(counts[pair] for pair in links))
    table = alignment.link_counts(odd_table(spark, texts), *models).collect()
    assert {(r.a, r.b): (r["count"], r.best) for r in table} == {pair: (n, n == most[pair[1]]) for pair, n in counts.items()}


def test_stretches_share_their_pairs(models):
    aligner = alignment.Aligner(*(open(m, "rb").read() for m in models))
    texts = [*random_texts(6, [" the", " Token", "ization", "é", ".", " 12"], 30, 20), None, ""]
    rows = []
    for stretches in ([texts], [texts[:7], texts[7:8], texts[8:30], texts[30:]]):
        row = {k: v[0] for k, v in alignment._block_row(aligner, 0, pa.array(range(len(texts))), stretches).to_pydict().items()}
        links = np.frombuffer(zstandard.ZstdDecompressor().decompress(row.pop("links")), "<u4")
        rows.append(row | {"linked": [row["pairs"][i] for i in links]})
    assert rows[0] == rows[1]
    assert collections.Counter(rows[0]["linked"]) == dict(zip(rows[0]["pairs"], rows[0]["counts"]))


def test_alignment_of_very_long_texts_and_odd_keys(spark, models, monkeypatch):
    text = " ".join(random_texts(3, ["word", "Ab", "x1", "the", " "], 3000, 5))
    aligner = alignment.Aligner(*(open(m, "rb").read() for m in models))
    monkeypatch.setattr(alignment, "PART", 1000)
    in_parts = aligner.encode(text)
    monkeypatch.undo()
    assert in_parts == aligner.encode(text) and in_parts[0]
    rows = alignment.alignment_report(odd_table(spark, ["a b", "a b", "x" * 200_000, None], [None, None, 5, 5]), *models).collect()
    assert sorted((r.doc_id is None, r.n_a > 0) for r in rows) == [(False, False), (False, True), (True, True), (True, True)]
    assert alignment.alignment_report(odd_table(spark, []), *models).count() == 0


# SimHash


def simhash_of(text) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: list[int], errors: int) -> list[int]:
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(prints):
            for j, y in enumerate(prints[:i]):
                if root[i] != root[j] and (x ^ y).bit_count() <= errors:
                    root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
                    changed = True
    return root


def test_components_equal_brute_force(spark):
    rng = random.Random(4)
    words = [f"W{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "One two"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(150)]
        for edits in (0, 0, 1, 1, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(150)] = rng.choice(words)
            texts.append(rng.choice(" \t\n").join(copy))
    prints = [simhash_of(t) for t in texts]
    rows = simhash.simhash_components(odd_table(spark, texts)).orderBy("doc_id").collect()
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    roots = smallest_reachable(prints, 4)
    assert [r.component_id for r in rows] == roots
    assert 12 < len(set(roots)) < 60


@pytest.mark.parametrize("blocks", [5, 6, 7, 8])
def test_every_number_of_blocks_finds_the_same_links(blocks):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for centre in prints[:20]:
        for flips in (1, 2, 4, 4, 5, 6):
            prints.append(centre ^ sum(1 << bit for bit in rng.sample(range(64), flips)))
    prints = np.unique(np.array(prints, dtype=np.uint64))
    root = np.arange(len(prints))
    for mask in simhash.tries(blocks):
        a, b = simhash.trie_links(prints, mask)
        root = simhash._merged(root, np.searchsorted(prints, a), np.searchsorted(prints, b))
    assert root.tolist() == smallest_reachable(prints.tolist(), 4)


def test_components_with_slices_and_odd_keys(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 3)
    entries = spark.createDataFrame([(i,) for i in (0, 1, 3, 7, 1 << 40, (1 << 40) + 1, -1)], "print long")
    links = simhash.fingerprint_links(entries)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in (0, 1, 3, 7, 1 << 40, (1 << 40) + 1)}
    rows = simhash.simhash_components(odd_table(spark, ["a b", "a b", "a b", None], [None, 9, 9, None])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("9", "9"), ("9", "9"), ("None", "9"), ("None", "None")]
    assert simhash.simhash_components(odd_table(spark, [])).count() == 0
