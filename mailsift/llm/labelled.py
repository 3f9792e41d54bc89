"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int, key: str = "doc_id", text: str = "text"
) -> list[tuple[str, int, str]]:
    """Whole texts of at most ``rows`` labelled keys of each class as (text, label, language), in a fixed pseudo-random order.

    ``usable`` says, by columns of the labels, which rows may be learned from. Empty texts and null
    labels are left out. Where many documents share a key, no more than ``2 * rows`` texts are taken in all.
    """
    known = labels.filter(usable & F.col(label).isin(0, 1)).select(F.col(key).alias("__key"), F.col(label).cast("int").alias("__label"))
    order = F.xxhash64("__key", F.lit(label))
    chosen = None
    for value in (0, 1):
        part = known.filter(F.col("__label") == value).orderBy(order, "__key").limit(rows)
        chosen = part if chosen is None else chosen.union(part)
    language = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = docs.select(F.col(key).alias("__key"), F.col(text).alias("__text"), language.alias("__lang"))
    found = texts.join(F.broadcast(chosen), "__key").filter(F.length("__text") > 0)  # at most 2 * rows small rows
    return [tuple(r) for r in found.orderBy(order, "__key", F.xxhash64("__text")).limit(2 * rows).select("__text", "__label", "__lang").collect()]
