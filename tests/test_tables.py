"""Jobs over the sample tables: keys stay unique and every message is accounted for."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mailsift.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_message_keys_history_and_sender_split(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    m = jobs.messages(spark, root)
    n = m.count()
    assert n > 0
    assert m.select("email_id").distinct().count() == n
    hist = jobs.pit_sender_history(spark, root)
    assert hist.count() == n and hist.select("email_id").distinct().count() == n
    split = jobs.sender_split(spark, root)
    assert split.count() == n
    assert split.agg(F.max("overlap_senders")).first()[0] == 0
    per_sender = split.groupBy("sender").agg(F.countDistinct("split").alias("k"))
    assert per_sender.filter(F.col("k") > 1).count() == 0
