"""Trailing message counts against a minute-by-minute replay."""

from __future__ import annotations

import random

import numpy as np
import pytest

from conftest import MESSAGE_SCHEMA, ts
from mailsift.operators import profiles


def test_frequency_profile_counts_every_message(spark):
    draw = random.Random(7)
    sent = {
        "busy": [draw.randrange(0, 300) + draw.random() / 2 for _ in range(80)],
        "two": [0, 10],
        "same": [3, 3, 3.5],
        "long": [0, 1, 30_000],
        "once": [5],
    }
    rows = [(s, m) for s, minutes in sent.items() for m in minutes]
    m = spark.createDataFrame([(i, s, "r", ts(at), 0) for i, (s, at) in enumerate(rows)], MESSAGE_SCHEMA)
    got = {r["sender"]: r for r in profiles.sender_frequency_profile(profiles.sender_sequence(m)).collect()}
    assert set(got) == set(sent)
    assert (got["once"]["total"], got["once"]["duration_min"], got["once"]["max_60"]) == (1, 0, 1)
    for sender in set(sent) - {"once"}:
        slots = np.floor(np.array(sent[sender])).astype(int)
        counts = np.bincount(slots - slots.min())
        trailing = {k: np.convolve(counts, np.ones(k, int))[: len(counts)] for k in (1, 5, 15, 30, 60)}
        row, five = got[sender], trailing[5]
        assert (row["total"], row["duration_min"]) == (len(slots), len(counts))
        assert [row[f"max_{k}"] for k in trailing] == [v.max() for v in trailing.values()]
        assert [row[c] for c in ("median_5", "p90_5", "p95_5", "p99_5")] == pytest.approx(np.percentile(five, [50, 90, 95, 99]))
        assert (row["var_5"], row["nonzero_mean_5"]) == pytest.approx((five.var(), five[five > 0].mean()))
        assert row["burst_ratio"] == pytest.approx(five.max() / five.mean())
