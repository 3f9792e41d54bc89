"""Text signals, statistics, splits and sessions against direct computations."""

from __future__ import annotations

import math
import statistics

import pytest

from pyspark.sql import functions as F

from mailsift.operators import profiles, splits, stats, text
from conftest import ts


def _msgs(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "email_id long, full_text string")


def test_keyword_hits_count_distinct_substrings(spark):
    terms = spark.createDataFrame([("win",), ("free",), ("click-here",)], "term string")
    m = _msgs(spark, ["You are a WINNER, win free stuff", "nothing here", None, "", "Click-Here free free"])
    got = {r["email_id"]: (r["keyword_count"], r["has_keyword"]) for r in text.keyword_hits(m, terms).collect()}
    assert got == {0: (2, 1), 1: (0, 0), 2: (0, 0), 3: (0, 0), 4: (2, 1)}


def test_clean_text_drops_stop_words_short_tokens_and_non_letters(spark):
    stops = spark.createDataFrame([("the",), ("re",), ("subject",)], "word string")
    m = _msgs(spark, ["RE: The Café offer!!! 50% off, go now", "   ", None, "!!!"])
    got = {r["email_id"]: r["clean_text"] for r in text.clean_text(m, stops).collect()}
    assert got == {0: "caf offer off now", 1: "", 2: "", 3: ""}


def test_welch_t_matches_formula(spark):
    spam = [3.0, 4.0, 5.0, 9.0]
    ham = [1.0, 2.0, 2.0, 3.0, 2.5]
    df = spark.createDataFrame([(x, 1) for x in spam] + [(x, 0) for x in ham] + [(None, 1)], "f double, label int")
    row = stats.t_test(df, ["f"]).first()
    a, b = statistics.variance(spam) / len(spam), statistics.variance(ham) / len(ham)
    t = (statistics.mean(spam) - statistics.mean(ham)) / math.sqrt(a + b)
    dof = (a + b) ** 2 / (a * a / (len(spam) - 1) + b * b / (len(ham) - 1))
    assert math.isclose(row["t"], t, rel_tol=1e-9)
    assert math.isclose(row["df"], dof, rel_tol=1e-9)
    assert 0 < row["p_value"] < 0.1


def test_constant_feature_gives_null_statistics(spark):
    df = spark.createDataFrame([(1.0, 1), (1.0, 1), (1.0, 0), (1.0, 0)], "f double, label int")
    assert stats.t_test(df, ["f"]).first()["t"] is None
    assert stats.label_correlation(df, ["f"]).first()["r"] is None


def test_chi_square_two_by_two_uses_yates(spark):
    rows = [("x", 1)] * 10 + [("x", 0)] * 20 + [("y", 1)] * 30 + [("y", 0)] * 15
    df = spark.createDataFrame(rows, "region string, label int")
    row = stats.chi_square(df, "region").first()
    obs = {("x", 1): 10, ("x", 0): 20, ("y", 1): 30, ("y", 0): 15}
    rt = {"x": 30, "y": 45}
    ct = {1: 40, 0: 35}
    n = 75
    want = sum((abs(o - rt[a] * ct[b] / n) - 0.5) ** 2 / (rt[a] * ct[b] / n) for (a, b), o in obs.items())
    assert math.isclose(row["chi2"], want, rel_tol=1e-12)
    assert row["dof"] == 1


def test_chronological_split_takes_earliest_share(small_messages):
    got = {r["email_id"]: r["split"] for r in splits.chronological_split(small_messages).collect()}
    assert sorted(e for e, s in got.items() if s == "train") == [1, 2, 3, 4, 5, 6, 7, 8]


def test_stratified_split_keeps_class_shares(spark):
    m = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "email_id long, label int")
    out = splits.stratified_split(m).groupBy("label", "split").count().collect()
    counts = {(r["label"], r["split"]): r["count"] for r in out}
    assert counts[(1, "train")] == 40 and counts[(1, "test")] == 10
    assert counts[(0, "train")] == 120 and counts[(0, "test")] == 30


def test_sessions_split_on_gaps_over_the_limit(spark):
    # one sender: gaps of exactly 60 minutes stay in a session, 61 minutes start a new one
    times = [0, 60, 121, 122, 300]
    rows = [(i, "s@x.example", "r@x.example", ts(t), 0) for i, t in enumerate(times)]
    rows.append((99, "solo@x.example", "r@x.example", ts(5), 1))
    m = spark.createDataFrame(rows, "email_id long, sender string, receiver string, utc_date timestamp_ntz, label int")
    got = {r["sender"]: r for r in profiles.sender_sessions(profiles.sender_sequence(m)).collect()}
    s = got["s@x.example"]
    assert s["sessions"] == 3 and s["max_size"] == 2 and s["longest_size"] == 2
    assert math.isclose(s["max_length_min"], 60.0)
    assert math.isclose(s["gap_min"], 61.0) and math.isclose(s["gap_max"], 178.0)
    solo = got["solo@x.example"]
    assert solo["sessions"] == 1 and solo["max_size"] == 1 and solo["gap_mean"] is None


def test_numeric_tokens_use_train_statistics(spark):
    train = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    df = spark.createDataFrame([(0, "hi", 2.5), (1, "yo", None), (2, "", 0.0)], "email_id long, text string, x double")
    got = {r["email_id"]: r["text"] for r in text.numeric_tokens(train, df, ["x"]).collect()}
    assert got == {0: "hi NUM0_50", 1: "yo NUM0_0", 2: " NUM0_-200"}


def test_sanitize_numeric_and_row_sum(spark):
    df = spark.createDataFrame(
        [(1, float("nan"), 3.0), (2, None, float("inf")), (3, 2.0, None)], "email_id long, hour double, f double"
    )
    clean = splits.sanitize_numeric(df, ["hour", "f"], {"hour": 12.0})
    got = {r["email_id"]: (r["hour"], r["f"]) for r in clean.collect()}
    assert got == {1: (12.0, 3.0), 2: (12.0, 0.0), 3: (2.0, 0.0)}
    sums = {r["email_id"]: r["feature_sum"] for r in splits.row_feature_sum(df.drop("hour"), ["f"]).collect()}
    assert sums[3] == 0.0 and sums[1] == 3.0


def test_union_corpora_aligns_by_name(spark):
    from mailsift.sources.mail import union_corpora

    a = spark.createDataFrame([("s@a.example", "hi")], "sender string, subject string")
    b = spark.createDataFrame([("body", "t@b.example")], "body string, sender string")
    rows = sorted(union_corpora({"a": a, "b": b}).collect(), key=lambda r: r["corpus"])
    assert [(r["corpus"], r["sender"], r["subject"], r["body"]) for r in rows] == [
        ("a", "s@a.example", "hi", None),
        ("b", "t@b.example", None, "body"),
    ]


def test_tfidf_rows_have_unit_length_and_capped_vocabulary(spark):
    m = _msgs(spark, ["free money now", "money money later", "meeting at noon", None, "free free free offer"])
    out = text.tfidf_features(m, max_features=4)
    assert out.select("term").distinct().count() <= 4
    norms = out.groupBy("email_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("n")).collect()
    assert norms and all(math.isclose(r["n"], 1.0, rel_tol=1e-9) for r in norms)
    idf = {r["term"]: r["idf"] for r in text.vocabulary_from_counts(text.term_counts(m), 5, 4).collect()}
    assert math.isclose(idf["free"], math.log(6 / 3) + 1)


def test_encode_category_codes(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b")], "email_id long, region string")
    got = {r["email_id"]: (r["region_code"], list(r["one_hot"])) for r in splits.encode_category(df, "region").collect()}
    assert got == {1: (1, [0, 1]), 2: (0, [1, 0]), 3: (None, [None, None]), 4: (1, [0, 1])}


def test_encode_category_takes_many_values(spark):
    df = spark.range(1500).selectExpr("id AS email_id", "lpad(id, 5, '0') AS region")
    got = splits.encode_category(df, "region")
    assert got.filter("region_code = email_id AND size(one_hot) = 1500 AND one_hot[region_code] = 1").count() == 1500


def test_term_weights_are_worked_out_where_the_messages_are(spark):
    m = spark.createDataFrame([(1, "aa bb aa"), (2, "bb cc"), (3, ""), (4, None)], "email_id long, full_text string")
    weights = text.transform_tfidf(m, text.fit_tfidf(m))
    assert "hashpartitioning" not in weights._jdf.queryExecution().executedPlan().toString()
    rows = {(r.email_id, r.term): r.weight for r in weights.collect()}
    assert set(rows) == {(1, "aa"), (1, "bb"), (1, "aa bb"), (1, "bb aa"), (2, "bb"), (2, "cc"), (2, "bb cc")}
    rare, common = math.log(5 / 2) + 1, math.log(5 / 3) + 1
    assert math.isclose(rows[1, "aa"], 2 * rare / math.sqrt(6 * rare**2 + common**2))


def test_a_bounded_sample_leaves_little_more_than_itself(spark):
    df = spark.range(20_000).withColumnRenamed("id", "email_id").repartition(16)
    order = F.xxhash64("email_id")
    want = [r.email_id for r in df.orderBy(order).limit(300).collect()]
    assert [r.email_id for r in splits.smallest_hashes(df, 300).collect()] == want
    assert splits._lowest_ranges(df, 300, order).count() < 330
    assert splits.smallest_hashes(df, 50_000).count() == 20_000


def test_split_column_agrees_with_the_split_table(spark):
    rows = [(i, ts(i * 7 % 10)) for i in range(23)]
    m = spark.createDataFrame(rows, "email_id long, utc_date timestamp_ntz")
    for fraction in (0.0, 0.8, 1.0):
        want = {r.email_id: r.split for r in splits.chronological_split(m, fraction).collect()}
        assert {r.email_id: r.split for r in splits.with_chronological_split(m, fraction).collect()} == want
