"""The neighbour classifier against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from mailsift.operators import models


def test_votes_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(90, 2)) * [1, 50]
    labels = (x[:, 0] + draw.normal(size=90) > 0).astype(int)
    rows = [(i, int(labels[i]), float(x[i, 0]), float(x[i, 1])) for i in range(90)]
    df = spark.createDataFrame(rows, "email_id long, label int, a double, b double")
    got = {r["email_id"]: r["probability"] for r in models.knn_scores(df.filter("email_id < 60"), df.filter("email_id >= 60"), ["a", "b"]).collect()}
    scaled = x / x[:60].std(axis=0)
    assert len(got) == 30
    for i, score in got.items():
        apart = np.sqrt(((scaled[:60] - scaled[i]) ** 2).sum(axis=1))
        nearest = np.argsort(apart)[:5]
        assert score == pytest.approx(np.average(labels[nearest], weights=1 / (apart[nearest] + 1e-9)))


def test_far_and_missing_values_get_a_vote(spark):
    train = spark.createDataFrame([(1, 1, 0.0), (2, 1, 1.0), (3, 0, None)], "email_id long, label int, a double")
    test = spark.createDataFrame([(4, 0, 1e6), (5, 0, None)], "email_id long, label int, a double")
    got = {r["email_id"]: r["predicted"] for r in models.knn_scores(train, test, ["a"], k=1).collect()}
    assert got == {4: 1, 5: 0}
