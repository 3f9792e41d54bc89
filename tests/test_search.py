"""Random search, its small models, and text weights, compared with plain calculations on made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from mailsift.operators import models


def made_up_rows(n: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Labels that no straight line separates: the sign of a product, with one row in twenty flipped."""
    rng = np.random.default_rng(3)
    x = rng.standard_normal((n, 4))
    return x, ((x[:, 0] * x[:, 1] > 0) ^ (rng.random(n) < 0.05)).astype(float)


def test_text_weights_and_balanced_classes(spark):
    texts = ["red fox", "red red hen", "blue fox", "red dog"]
    train = spark.createDataFrame([(i, t, int(i == 2)) for i, t in enumerate(texts)], "email_id long, text string, label int")
    model = models.fit_text(train)
    terms = next(s for s in model.stages if hasattr(s, "vocabulary")).vocabulary
    row = model.transform(train.filter("email_id = 1")).first()["_text"].toArray()
    weight = {"red": 2 * (math.log(5 / 4) + 1), "hen": math.log(5 / 2) + 1, "red red": math.log(5 / 2) + 1, "red hen": math.log(5 / 2) + 1}
    length = math.sqrt(sum(w * w for w in weight.values()))
    assert {t: w for t, w in zip(terms, row) if w} == pytest.approx({t: w / length for t, w in weight.items()})
    flat = spark.createDataFrame([(i, int(i == 0), 1.0) for i in range(10)], "email_id long, label int, a double")
    for balanced, share in ((False, 0.1), (True, 0.5)):
        _, scored = models.fit_score(flat, flat, ["a"], "logistic", balanced=balanced)
        assert scored.first().probability == pytest.approx(share, abs=1e-3)
