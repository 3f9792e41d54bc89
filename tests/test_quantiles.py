"""Exact quantiles and the reports built on them, against numpy on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from mailsift.operators import profiles, reports, stats
from mailsift.operators.quantiles import exact_quantiles

FEATURES = ["a", "b"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    made = [(i, rng.choice((0, 1)), rng.choice((0.0, 1.0, 1.0, 7.5)), rng.gauss(0, 3)) for i in range(200)]
    return [*made, (200, 1, None, 0.25), (201, 0, None, None)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "email_id long, label int, a double, b double")


def test_quantiles_with_ties_single_rows_and_a_busy_key(spark):
    rng = random.Random(9)
    values = {"busy": [rng.choice((1.0, 2.0, 2.0, rng.random())) for _ in range(3000)], "one": [4.0], "two": [1.0, 2.0], "none": [None]}
    table = spark.createDataFrame([(k, v) for k, own in values.items() for v in own] + [(None, 1.0)], "key string, value double")
    probabilities = [0.0, 0.1, 0.5, 0.95, 1.0]
    found = {r.key: r for r in exact_quantiles(table, ["key"], "value", probabilities).collect()}
    assert set(found) == {"busy", "one", "two"}
    for key, row in found.items():
        assert row["quantiles"] == pytest.approx(np.quantile(values[key], probabilities).tolist())
        assert (row["rows"], row["distinct_values"]) == (len(values[key]), len(set(values[key])))


def test_column_profile_and_class_comparison(table, rows):
    known = {f: [r[i] for r in rows if r[i] is not None] for i, f in ((2, "a"), (3, "b"))}
    for row in reports.profile_columns(table, FEATURES).collect():
        own = known[row.column_name]
        expected = [len(rows) - len(own), len(set(own)), sum(v != 0 for v in own), np.mean(own), np.std(own, ddof=1), min(own)]
        assert list(row)[1:] == pytest.approx([*expected, *np.quantile(own, [0.25, 0.5, 0.75]), max(own)])
    for row in reports.compare_classes(table, FEATURES).collect():
        at = 2 + FEATURES.index(row.feature)
        spam, ham = ([r[at] for r in rows if r[1] == label and r[at] is not None] for label in (1, 0))
        assert [row.spam_median, row.ham_median] == pytest.approx([np.median(spam), np.median(ham)])
        assert row.ratio == pytest.approx(np.mean(spam) / np.mean(ham))


def test_information_value_and_complementary_pairs(table, rows):
    found = {r.feature: r for r in stats.information_value(table, FEATURES).collect()}
    values = [(r[1], r[3]) for r in rows if r[3] is not None]
    edges = np.quantile([v for _, v in values], np.linspace(0, 1, 11)[1:-1])
    counts = np.zeros((2, 10))
    for label, value in values:
        counts[label, np.searchsorted(edges, value, side="left")] += 1
    counts[0, 0] += 1  # the row without a value falls into the lowest bin
    good, bad = np.maximum(counts / counts.sum(axis=1, keepdims=True), 0.0001)
    assert found["b"].iv == pytest.approx(float(((good - bad) * np.log(good / bad)).sum()))
    spam = [r for r in rows if r[1] == 1 and r[2] is not None]
    flags = [[r[i] > np.median([s[i] for s in rows if s[1] == 1 and s[i] is not None]) for r in spam] for i in (2, 3)]
    (pair,) = stats.complementary_pairs(table, FEATURES).collect()
    assert pair.r == pytest.approx(np.corrcoef(flags)[0, 1], abs=1e-6)


def test_median_deviation_of_gaps(spark):
    gaps = {"x": [None, 1.0, 5.0, 5.0, 30.0], "y": [None, 2.0]}
    made = [(s, i + 1, len(own), float(i), g) for s, own in gaps.items() for i, g in enumerate(own)]
    seq = spark.createDataFrame(made, "sender string, pos long, n long, us double, gap double")
    found = {r.sender: r.gap_mad for r in profiles.sender_irregularity(seq).collect()}
    assert found == {"x": 2.0, "y": 0.0}
