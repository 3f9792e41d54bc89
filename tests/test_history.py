"""Point-in-time history: brute force, look-ahead safety and bucket invariance."""

from __future__ import annotations

import math
import statistics

from pyspark.sql import functions as F

from mailsift.operators import history
from mailsift.operators.ordering import running_totals


def _ordered(rows):
    return sorted(rows, key=lambda r: (r["utc_date"], r["email_id"]))


def _brute_history(rows):
    rows = _ordered(rows)
    out = {}
    seen_n, seen_s = 0, 0
    per = {}
    for r in rows:
        prior = seen_s / seen_n if seen_n else 0.0
        n, s = per.get(r["sender"], (0, 0))
        out[r["email_id"]] = (n, s, s / n if n else prior, int(n == 0), prior)
        per[r["sender"]] = (n + 1, s + r["label"])
        seen_n, seen_s = seen_n + 1, seen_s + r["label"]
    return out


def test_sender_history_matches_brute_force(small_messages):
    rows = [r.asDict() for r in small_messages.collect()]
    want = _brute_history(rows)
    got = {r["email_id"]: r for r in history.pit_sender_history(small_messages).collect()}
    for eid, (n, s, rate, first, _) in want.items():
        g = got[eid]
        assert (g["prior_count"], g["prior_spam_count"], g["is_first_message"]) == (n, s, first)
        assert math.isclose(g["prior_spam_rate"], rate, abs_tol=1e-12)


def test_global_prior_matches_brute_force(small_messages):
    want = _brute_history([r.asDict() for r in small_messages.collect()])
    got = {r["email_id"]: r["prior"] for r in history.pit_global_prior(small_messages).collect()}
    assert {k: round(v[4], 12) for k, v in want.items()} == {k: round(v, 12) for k, v in got.items()}


def test_history_ignores_later_rows_and_labels(small_messages):
    before = {r["email_id"]: tuple(r) for r in history.pit_sender_history(small_messages).collect()}
    later = small_messages.sparkSession.createDataFrame(
        [(99, "hot@a.example", "q@e.example", None, 1)], small_messages.schema
    ).withColumn("utc_date", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"))
    flipped = small_messages.withColumn(
        "label", F.when(F.col("email_id") == 10, 1 - F.col("label")).otherwise(F.col("label"))
    )
    after = {r["email_id"]: tuple(r) for r in history.pit_sender_history(flipped.unionByName(later)).collect()}
    for eid, row in before.items():
        assert after[eid] == row


def test_sender_gaps_match_brute_force(small_messages):
    rows = _ordered([r.asDict() for r in small_messages.collect()])
    want = {}
    per = {}
    for r in rows:
        times, gaps = per.setdefault(r["sender"], ([], []))
        gap = (r["utc_date"] - times[-1]).total_seconds() if times else -1.0
        gaps.append(gap)
        std = statistics.stdev(gaps[:-1]) if len(gaps) - 1 >= 2 else 0.0
        first = times[0] if times else r["utc_date"]
        want[r["email_id"]] = (gap, std, (r["utc_date"] - first).total_seconds() / 86400)
        times.append(r["utc_date"])
    got = {r["email_id"]: r for r in history.pit_sender_gaps(small_messages).collect()}
    for eid, (gap, std, days) in want.items():
        assert math.isclose(got[eid]["gap_seconds"], gap, abs_tol=1e-9)
        assert math.isclose(got[eid]["days_since_first"], days, abs_tol=1e-9)


def test_running_totals_do_not_depend_on_bucket_count(small_messages):
    sums = {"n": F.lit(1).cast("long"), "s": F.col("label").cast("long")}
    results = []
    for buckets in (1, 3, 7):
        out = running_totals(small_messages, ["sender"], ("utc_date", "email_id"), sums=sums, buckets=buckets)
        results.append(sorted((r["email_id"], r["n"], r["s"]) for r in out.collect()))
    assert results[0] == results[1] == results[2]


def test_domain_reputation_ignores_later_rows_and_labels(small_messages):
    before = {r["email_id"]: tuple(r) for r in history.pit_domain_reputation(small_messages).collect()}
    later = small_messages.sparkSession.createDataFrame(
        [(98, "new@a.example", "x@b.example", None, 1)], small_messages.schema
    ).withColumn("utc_date", F.lit("2031-01-01 00:00:00").cast("timestamp_ntz"))
    flipped = small_messages.withColumn(
        "label", F.when(F.col("email_id") == 10, 1 - F.col("label")).otherwise(F.col("label"))
    )
    after = {r["email_id"]: tuple(r) for r in history.pit_domain_reputation(flipped.unionByName(later)).collect()}
    for eid, row in before.items():
        assert after[eid] == row
    # message 4 has two earlier a.example messages (1 and 2), both spam
    assert before[4][2] == 2


def test_risk_scores_match_brute_force(small_messages):
    cal = small_messages.select(
        "email_id", "utc_date", "label",
        F.hour("utc_date").alias("hour"),
        F.weekday("utc_date").alias("weekday"),
        F.when(F.col("email_id") % 2 == 0, "Americas").otherwise("Asia-Pacific").alias("timezone_region"),
    )
    rows = _ordered([r.asDict() for r in cal.collect()])
    want = {}
    for i, r in enumerate(rows):
        earlier = rows[:i]
        prior = sum(e["label"] for e in earlier) / len(earlier) if earlier else 0.0

        def risk(keys):
            same = [e["label"] for e in earlier if all(e[k] == r[k] for k in keys)]
            return sum(same) / len(same) if same else prior

        want[r["email_id"]] = (risk(["hour"]), risk(["weekday"]), risk(["timezone_region"]), risk(["timezone_region", "hour"]))
    got = {r["email_id"]: tuple(r)[1:] for r in history.pit_risk_scores(cal).collect()}
    for eid, vals in want.items():
        assert all(math.isclose(g, w, abs_tol=1e-12) for g, w in zip(got[eid], vals)), eid


def test_asof_sender_history_uses_strictly_earlier_training_rows(small_messages):
    spark = small_messages.sparkSession
    train_ids = {1, 2, 3, 4, 5, 6, 7, 8}
    split = spark.createDataFrame([(i, "train" if i in train_ids else "test") for i in range(1, 11)], "email_id long, split string")
    rows = [r.asDict() for r in small_messages.collect()]
    train = [r for r in rows if r["email_id"] in train_ids]
    mean = sum(r["label"] for r in train) / len(train)
    got = {r["email_id"]: r for r in history.asof_sender_history(small_messages, split).collect()}
    for r in rows:
        prev = [t for t in train if t["sender"] == r["sender"] and t["utc_date"] < r["utc_date"]]
        assert got[r["email_id"]]["train_count"] == len(prev)
        rate = sum(t["label"] for t in prev) / len(prev) if prev else mean
        assert math.isclose(got[r["email_id"]]["train_spam_rate"], rate, abs_tol=1e-12)
        hours = min((r["utc_date"] - max(t["utc_date"] for t in prev)).total_seconds() / 3600, 168.0) if prev else 168.0
        assert math.isclose(got[r["email_id"]]["hours_since_last"], hours, abs_tol=1e-9)
