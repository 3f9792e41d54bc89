"""Text operators against brute force, exact round trips and held-out accuracy. All texts are made up."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

from mailsift.llm import decontamination, near_duplicates, quality, repeated_text, secrets, sentence_pieces, token_counts, toxicity

DOCS = "doc_id long, text string, lang string, source string"


def sentence(rng: random.Random, words: int, vocabulary: int = 500) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def table(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else "a") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_pieces_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, own, rng = sentencepiece.SentencePieceProcessor(model_file=path), sentence_pieces.PieceCodec(path), random.Random(3)
    parts = [" ", "   ", "the", "ing", "é", "▁", "\n", "漢字", "𝔘", "<s>", "<0x0A>", ".", "'s", "42", "\x00", "ñ", "Xy"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert own.encode(text).tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids)


def test_piece_round_trip_in_spark(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.encode_documents(table(spark, ["a b", "", None, "x" * 5000]), path)
    rows = sentence_pieces.decode_documents(encoded, path).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == ["a b", "", "", "x" * 5000]
    assert rows[2].ids == [1, 2]


@pytest.mark.parametrize("length", [400])
def test_repeated_bytes_equal_brute_force(spark, length):
    rng = random.Random(5)
    passage, other = sentence(rng, 120), sentence(rng, 100)
    texts = [sentence(rng, 150) + passage + "é", passage[7:], other, other, "ab" * 300, None, "", "short", passage[:399]]
    data = [(t or "").encode() for t in texts]
    count = collections.Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    expected = []
    for b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if count[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone) if not g)
        runs = sum(1 for x, y in zip(b"\0" + bytes(gone), gone) if y and not x)
        expected.append((len(b), len(b) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    got = repeated_text.removal_report(table(spark, texts), length=length).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == expected


def test_difference_cover_is_complete():
    period, cover = repeated_text.PERIOD, repeated_text.COVER
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_near_duplicates(spark):
    rng = random.Random(1)
    base = sentence(rng, 300)
    edited = base.replace(base.split()[150], "changed", 1)
    texts = [sentence(rng, 300), base, base, edited, sentence(rng, 200), None, "", "one two", "one two"]
    rows = near_duplicates.near_duplicate_classes(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.class_id for r in rows] == [0, 1, 1, 1, 4, 5, 6, 7, 7]
    kept = near_duplicates.keep_one_per_class(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5, 6, 7]


def test_near_duplicates_within_a_boilerplate_family(spark):
    rng = random.Random(7)
    boilerplate = sentence(rng, 260, 10**6)
    own = [sentence(rng, 40, 10**6) for _ in range(1000)]
    partners = {1000 + i: 100 + 40 * i for i in range(20)}
    texts = [f"{boilerplate} {words}" for words in own]
    texts += [f"{boilerplate} {' '.join(own[i].split()[:12])} {sentence(rng, 27, 10**6)}" for i in partners.values()]
    rows = near_duplicates.near_duplicate_classes(table(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: partners.get(i, i) for i in range(1020)}


def test_one_of_each_class_stays_with_null_and_repeated_keys(spark):
    rng = random.Random(6)
    a, b, c, d = (sentence(rng, 60) for _ in range(4))
    rows = [(None, a), (None, b), (3, c), (3, c), (4, d), (4, a), (None, None)]
    kept = near_duplicates.keep_one_per_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(None, b), (3, c), (4, d), (4, a), (None, None)]))


def test_dart_signatures_estimate_weighted_similarity():
    rng = random.Random(2)
    words = sentence(rng, 2000).split()
    a, b = (near_duplicates.shingles(" ".join(w)) for w in (words[:1500], words[300:]))
    true = len(set(a.tolist()) & set(b.tolist())) / len(set(a.tolist()) | set(b.tolist()))
    same = near_duplicates.dart_signature(a, 2000) == near_duplicates.dart_signature(b, 2000)
    assert abs(same.mean() - true) < 0.05


def test_contamination_finds_changed_numbers_and_names(spark):
    item = "A farmer named Alice sells 12 apples and 30 pears to Bob while Alice keeps the other 12 apples for later use"
    copy = item.replace("Alice", "Maria").replace("12", "7").replace("30", "44").replace("Bob", "Ken")
    mixed = copy.replace("other 7", "other 9").replace("while Maria", "while Tom")
    docs = table(spark, [f"Some text before. {copy} and after", "nothing of the kind is here at all, really", f"So: {mixed}", None, ""])
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.find_contamination(docs, bench).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 1)]
    assert decontamination.remove_contaminated(docs, bench).count() == 4


def test_contamination_finds_edited_copies(spark):
    item = "the river carries more water in spring than in autumn since snow melts on the high slopes above its long valley"
    changed = item.replace("carries", "holds").replace("autumn", "winter").replace("high", "steep")
    added = item.replace("in spring", "during every spring").replace("the high", "high").replace("its long", "its very long")
    other = "the river is long and in spring the snow melts but nobody lives on the slopes above the lake these days"
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.find_contamination(table(spark, [f"so {changed} as said", added, other, item]), bench).collect()
    assert sorted(r.doc_id for r in found) == [0, 1, 3]
    assert {r.coverage for r in found if r.doc_id == 3} == {1.0}


def test_contamination_finds_names_that_begin_sentences(spark):
    items = [
        "Alice has 12 apples. Bob gives her 3 more. Alice eats 2 of them. How many apples does Alice have now?",
        "Carol buys 5 apples and 5 pears at the market. Dave eats 2 of the pears. How much fruit does Carol bring home?",
    ]
    copies = [
        "Maria has 31 apples. Ken gives her 8 more. Maria eats 6 of them. How many apples does Maria have now?",
        "Nina buys 7 apples and 9 pears at the market. Omar eats 4 of the pears. How much fruit does Nina bring home?",
        "Tom has 3 pens. Eve wants 4 more. Tom asks 2 of his friends. How many pens do they have?",
    ]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_contamination(table(spark, [f"Question: {c}" for c in copies]), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1)]


def test_secrets_copied_widely_are_examples(spark):
    # Invented credentials.
    example, own = "password=sampleSample123", 'token = "q8Zr51LmXw09TbVc"'
    texts = [f"é {example}", example, example, own, "secret=short", None, "AKIA" + "Z9" * 8]
    rows = secrets.secret_report(table(spark, texts, list("abcdefg"))).orderBy("doc_id").collect()
    assert [r.n_assign for r in rows] == [1, 1, 1, 1, 0, 0, 0]
    assert [r.n_live for r in rows] == [0, 0, 0, 1, 0, 0, 1]
    assert rows[0].spans == f"assign:2:{2 + len(example)}"
    assert rows[0].base_sha256 == hashlib.sha256(rows[0].spans.encode()).hexdigest()
    masked = secrets.redact_secrets(table(spark, texts, list("abcdefg"))).orderBy("doc_id").collect()
    assert masked[0].text == texts[0] and "q8Zr" not in masked[3].text and masked[5].text is None


def test_token_histogram_answers_limits(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = ["a b c", "a b c", "a", None, " ".join("a" * 50)]
    lengths = [3, 3, 1, 0, 50]
    histogram = token_counts.length_histogram(table(spark, texts), path)
    for row in histogram.collect():
        assert row.documents == lengths.count(row.length)
        assert row.truncated_tokens == sum(min(n, row.length) for n in lengths)
        assert row.longer == sum(n > row.length for n in lengths)
        assert row.total_tokens == sum(lengths)
    report = {r.context_limit: r for r in token_counts.limit_report(histogram, [2, 10, 100]).collect()}
    assert [report[x].kept_tokens for x in (2, 10, 100)] == [sum(min(n, x) for n in lengths) for x in (2, 10, 100)]


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(400):
        good, toxic = i % 2, int(i % 4 < 1)
        words = sentence(rng, 80, 300).split() if good else [w for w in sentence(rng, 6).split() for _ in range(15)]
        words.insert(rng.randrange(20), "scoundrel" if toxic else "friend")
        texts.append(" ".join(words))
        labels.append((i, good, toxic))
    docs = table(spark, [*texts, "", None])
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    usable = F.col("doc_id") % 5 != 0
    for scored, column in ((quality.quality_scores(docs, known, usable, 0.5), 1), (toxicity.toxicity_scores(docs, known, usable, 0.5), 2)):
        rows = scored.filter("doc_id % 5 = 0 and doc_id < 400").collect()
        assert sum(r.predicted == labels[r.doc_id][column] for r in rows) >= 0.95 * len(rows)
        assert scored.filter("score between 0 and 1").count() == 402
    assert quality.quality_scores(docs, known.limit(0), usable, 0.5).select("score").distinct().collect()[0][0] == 0.5


@pytest.mark.parametrize(
    "job",
    [
        repeated_text.removal_report,
        near_duplicates.near_duplicate_classes,
        secrets.secret_report,
        lambda docs: decontamination.find_contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    ],
)
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], DOCS)).count() == 0


def test_ids_of_many_texts_stay_with_their_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.range(2 * sentence_pieces.TOGETHER + 7).coalesce(1).selectExpr("id", "concat('text ', id) AS text")
    decoded = sentence_pieces.decode_documents(sentence_pieces.encode_documents(docs, path), path)
    assert decoded.filter("decoded = text").count() == 2 * sentence_pieces.TOGETHER + 7


def test_places_of_repeated_names_return_in_one_row_per_stretch():
    places, names = [np.arange(3)] * 20, [np.arange(3 * i, 3 * i + 3).astype(np.uint64) for i in range(20)]
    stretches = [repeated_text._frame(s, repeated_text._dealt(list(range(20 * s, 20 * s + 20)), places, names, 1, 8)) for s in (0, 1)]
    found = repeated_text._repeated(8)(pd.concat(stretches))
    assert list(found["stretch"]) == [0, 1]
    texts = repeated_text._by_text(found[found["stretch"] == 1])
    assert list(texts["node"]) == list(range(20, 40))
    assert all(repeated_text._places(p).tolist() == [0, 1, 2] for p in texts["places"])
