"""Values at the edges: ties, clock changes, column order and leap seconds. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailsift.functions.dates import parse_date_header
from mailsift.operators import models, profiles, stats
from mailsift.sources.csv_io import read_feature_csv, write_feature_csv


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_auc_is_not_folded(spark):
    rows = [(i, float(i), int(i < 5)) for i in range(10)]
    df = spark.createDataFrame(rows, "email_id long, x double, label int")
    assert stats.rank_features_auc(df, ["x"]).first()["auc"] == 0.0


def test_rank_sums_with_millions_of_ties(spark):
    df = spark.range(2_300_000).select(F.col("id").alias("email_id"), F.lit(1.0).alias("x"), (F.col("id") % 2).cast("int").alias("label"))
    assert stats.mann_whitney(df, ["x"]).first()["p_value"] == 1.0


def test_second_sixty_is_no_time(spark):
    df = spark.createDataFrame([("Mon, 5 Jan 2015 10:00:60 +0000",), ("Mon, 5 Jan 2015 10:00:59 +0000",)], "h string")
    assert [r.ok for r in df.select(parse_date_header(F.col("h")).alias("p")).select("p.ok").collect()] == [False, True]


def test_skipped_hour_counts_and_exports_as_written(new_york, tmp_path):
    hours = [dt.datetime(2020, 3, 8, 2, 30), dt.datetime(2020, 3, 8, 3, 30)]
    df = new_york.createDataFrame([("a@b.example", h) for h in hours], "sender string, utc_date timestamp_ntz")
    assert profiles.sender_peak_volume(df).first()["max_per_hour"] == 1
    write_feature_csv(df, str(tmp_path / "out"))
    back = read_feature_csv(new_york, str(tmp_path / "out"), ["utc_date", "sender"]).orderBy("utc_date").collect()
    assert [tuple(r) for r in back] == [("2020-03-08 02:30:00", "a@b.example"), ("2020-03-08 03:30:00", "a@b.example")]


def test_logistic_penalty_follows_the_number_of_rows(spark):
    rows = [(i, float(i % 7), int(i % 7 > 3)) for i in range(70)]
    df = spark.createDataFrame(rows, "email_id long, x double, label int")
    model = models.fit_pipeline(models.feature_pipeline(["x"], "logistic", {"C": 2.0}), df)
    assert model.stages[-1].getRegParam() == pytest.approx(1 / (2.0 * 70))
