"""Look-ups in stop words, lemmas, suffix rules, the lexicon and spam terms, against plain Python."""

from __future__ import annotations

import math
import random
import re

import pytest

from mailsift.operators import text

# Made-up texts for these tests: odd characters, repeats, empty and missing texts.
TEXTS = [
    "The offers keep running, mice running",
    None,
    "",
    "!!!",
    "the THE the",
    "sings songs offers é naïve 𝒳win𝒳 ßwin",
    "not good, very good; very bad not  awful",
    "don't WIN! click-here\nfree" + " free offers" * 500,
]


def _messages(spark, texts=TEXTS):
    rows = [(i, t, t, "good", i % 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "email_id long, full_text string, body string, subject string, label int")


def _tokens(t, stops):
    return [w for w in re.findall("[a-z]+", (t or "").lower()) if len(w) > 2 and w not in stops]


def _stem(word, rules):
    fitting = [(-len(s), r) for s, r, n in rules if word.endswith(s) and len(word) - len(s) >= n]
    if not fitting:
        return word
    size, replacement = min(fitting)
    return word[: len(word) + size] + replacement


@pytest.mark.parametrize("extra", [0, 60_000])
def test_clean_words_lemmas_and_stems_with_resources_of_any_size(spark, extra):
    filler = spark.range(extra).selectExpr("concat('zz', id) AS w")
    stops, forms = {"the"}, {"offers": "offer", "running": "run", "mice": "mouse"}
    rules = [("ing", "", 3), ("s", "", 3), ("ngs", "ng", 2), ("er", "", 2)]
    stop_table = spark.createDataFrame([("the",), ("the",), (None,)], "word string").union(filler)
    lemma_table = spark.createDataFrame(list(forms.items()), "token string, lemma string").union(filler.selectExpr("w", "w"))
    rule_table = spark.createDataFrame(rules, "suffix string, replacement string, min_stem int").union(filler.selectExpr("w", "''", "1"))
    m = _messages(spark)

    cleaned = {r["email_id"]: (r["tokens"], r["clean_text"]) for r in text.clean_text(m, stop_table).collect()}
    formed = {r["email_id"]: (r["lemmas"], r["stems"]) for r in text.lemmatize_and_stem(m, stop_table, lemma_table, rule_table).collect()}
    for i, t in enumerate(TEXTS):
        tokens = _tokens(t, stops)
        lemmas = [forms.get(w, w) for w in tokens]
        assert cleaned[i] == (tokens, " ".join(tokens))
        assert formed[i] == (lemmas, [_stem(w, rules) for w in lemmas])


def test_empty_resources_change_nothing(spark):
    m = _messages(spark, ["The offers", None])

    def none(schema):
        return spark.createDataFrame([], schema)

    stops, lemmas = none("word string"), none("token string, lemma string")
    out = text.lemmatize_and_stem(m, stops, lemmas, none("suffix string, replacement string, min_stem int")).collect()
    assert {r["email_id"]: (r["lemmas"], r["stems"]) for r in out} == {0: (["the", "offers"], ["the", "offers"]), 1: ([], [])}
    assert [r["keyword_count"] for r in text.keyword_hits(m, none("term string")).collect()] == [0, 0]
    assert {r["body_sentiment"] for r in text.sentiment_scores(m, none("token string, valence double, kind string")).collect()} == {0.0}


def test_sentiment_applies_the_word_directly_before(spark):
    lexicon = [("good", 2.0, "word"), ("bad", -2.5, "word"), ("awful", -3.0, "word"), ("not", 0.0, "negator"), ("very", 0.293, "booster")]
    out = text.sentiment_scores(_messages(spark), spark.createDataFrame(lexicon, "token string, valence double, kind string"))
    got = {r["email_id"]: r for r in out.collect()}
    s = 2.0 * -0.74 + 2.293 - 2.793 + -3.0 * -0.74
    assert math.isclose(got[6]["body_sentiment"], s / math.sqrt(s * s + 15))
    assert len(got) == len(TEXTS) and got[1]["body_sentiment"] == 0.0
    assert all(math.isclose(r["subject_sentiment"], 2 / math.sqrt(19)) for r in got.values())


def test_keyword_counts_equal_substring_search(spark):
    rng = random.Random(5)
    terms = {"".join(rng.choices("abc -", k=rng.randint(1, 7))) for _ in range(300)} | {"win", "click-here", "𝒳win", "é", "free offers free"}
    texts = TEXTS + ["".join(rng.choices("abc -", k=rng.randint(0, 60))) for _ in range(40)]
    table = spark.createDataFrame([(t,) for t in sorted(terms)] + [("WIN",), ("",), (None,)], "term string")
    got = {r["email_id"]: (r["keyword_count"], r["has_keyword"]) for r in text.keyword_hits(_messages(spark, texts), table).collect()}
    for i, t in enumerate(texts):
        n = sum(term in (t or "").lower() for term in terms)
        assert got[i] == (n, int(n > 0))


def test_top_tokens_leave_out_stop_words(spark):
    m = _messages(spark, ["win win the the the", "ham the", "win now now"])
    got = text.top_tokens(m, spark.createDataFrame([("the",)], "word string"), k=2).filter("field = 'body'").collect()
    assert {(r["label"], r["rank"], r["word"], r["count"]) for r in got} == {(0, 1, "win", 3), (0, 2, "now", 2), (1, 1, "ham", 1)}
