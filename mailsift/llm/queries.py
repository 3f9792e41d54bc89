"""Corpus jobs over a folder of Parquet tables, with production parameters.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Each job reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import (
    alignment,
    decontamination,
    near_duplicates,
    neighbours,
    quality,
    repeated_text,
    resampling,
    secrets,
    sentence_pieces,
    simhash,
    token_counts,
    toxicity,
)

OLD_SHARDS, NEW_SHARDS = 16, 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int, key: str = "doc_id") -> Column:
    """A stable fold number of each key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; fold 1 of 3 is held out from training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = toxicity.toxicity_scores(docs, labels, _fold(3) != 1, threshold=0.7)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted", "alert")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, told apart from widely copied examples by who else holds them."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, perhaps with other numbers, names or units."""
    return decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into sentence pieces, decode the ids, and return digests of both."""
    return sentence_pieces.round_trip_digests(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token totals, quantiles and truncated totals for every context limit."""
    return token_counts.length_histogram(_table(spark, folder, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; fold 0 of 5 is held out from training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = quality.quality_scores(docs, labels, _fold(5) != 0, threshold=0.3)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat elsewhere in strings of 400 bytes or more, and a digest of the rest."""
    return repeated_text.removal_report(_table(spark, folder, "documents"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary correspond in every document."""
    return alignment.alignment_report(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document among those whose SimHash fingerprints differ in at most four bits."""
    return simhash.simhash_components(_table(spark, folder, "documents"))
