"""Pipeline stages on rows with null and repeated keys and columns whose names the operators use. All texts are made up."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from mailsift.llm import decontamination, labelled, quality, repeated_text, secrets, staging


def test_redaction_tells_rows_apart(spark):
    # Invented credentials.
    texts = ["password=Qz81LmXw09TbVc", "see token = q8Zr51LmXw09Tb here", "password=Kp72NnRt55WcYd", "nothing"]
    docs = spark.createDataFrame([(k, t, "a") for k, t in zip([7, 7, None, None], texts)], "doc_id long, text string, source string")
    masked = {r.text for r in secrets.redact_secrets(docs).collect()}
    assert masked == {"[SECRET]", "see [SECRET] here", "nothing"}


def test_decontamination_tells_rows_apart(spark):
    item = "the river carries more water in spring than in autumn since snow melts on the high slopes above its long valley"
    docs = spark.createDataFrame([(None, item), (3, item), (3, "a clean text"), (None, "another one")], "doc_id long, text string")
    kept = decontamination.remove_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == ["a clean text", "another one"]


def test_quality_stage_leaves_own_columns_alone(spark):
    docs = spark.createDataFrame([(1, "some text", 42.0, "x")], "doc_id long, text string, score double, predicted string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [tuple(r) for r in quality.keep_good(docs, labels, F.lit(True), threshold=0.3).collect()] == [(1, "some text", 42.0, "x")]


def test_repeats_are_found_whatever_the_key(spark):
    passage = " ".join(f"word{i}" for i in range(70))
    rows = [(None, passage), (4, f"start {passage} end"), (5, "nothing of note"), (5, f"{passage} again"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.n_bytes, r.n_removed) for r in repeated_text.removal_report(docs).collect())
    n = len(passage)
    # The blank after the passage repeats in two texts.
    assert got == [(0, 0), (15, 0), (n, n), (n + 6, n + 1), (n + 10, n + 1)]
    kept = sorted(r.text or "" for r in repeated_text.remove_repeats(docs).collect())
    assert kept == ["", "", "again", "nothing of note", "start end"]


def test_training_takes_whole_texts_and_bounds_repeated_keys(spark):
    long = "x" * 50_000
    docs = spark.createDataFrame([(1, long)] + [(2, f"copy {i}") for i in range(30)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert long in [t for t, _, _ in labelled.training_sample(docs, labels, "quality", F.lit(True), 100)]
    assert len(labelled.training_sample(docs, labels, "quality", F.lit(True), 5)) == 10


def test_decontamination_of_headings_and_short_items(spark):
    item = "the river Rhine carries more water in spring than in autumn since snow melts on the high slopes above its long valley"
    short = "How tall is the Eiffel Tower"
    texts = [
        f"BREAKING NEWS TODAY: {item.upper()}", f"{item.title()}", "I asked them: How tall is the Eiffel Tower? Nobody knew.",
        "How tall is the Leaning Tree of our town", "THE RIVER IS LONG AND ITS WATER IS COLD IN SPRING AND IN AUTUMN AS WELL",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, short), (3, "the river")], "item_id long, text string")
    found = decontamination.find_contamination(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (2, 2)]


def test_workers_get_few_rows_at_once(spark):
    @F.pandas_udf("long")
    def together(ids: pd.Series) -> pd.Series:
        return pd.Series([len(ids)] * len(ids))

    before = spark.conf.get(staging.BATCH_ROWS)
    stored = staging.staged(spark.range(0, 2500, 1, 1).select(together("id").alias("n")), "batches")
    assert stored.agg(F.max("n")).first()[0] == 1000
    assert spark.conf.get(staging.BATCH_ROWS) == before
