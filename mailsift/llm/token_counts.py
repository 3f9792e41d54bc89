"""Exact token counts for every context limit from one histogram of lengths.

Each whole text is encoded once. Documents are then counted by encoded length,
and sums over the longer lengths answer any question about a context limit:
how many tokens there are, how many remain if each text is cut at the limit,
and which share of documents fits.

Null texts count as empty and have length 0; an empty table gives an empty histogram.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.ordering import running_totals

#: The split pattern that belongs to byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between two other characters always starts a token, so texts may be cut there.
CUT, PART = re.compile(r"(?<=\S) (?=\S)"), 500_000


@lru_cache(maxsize=2)
def _encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(encoding: tiktoken.Encoding, text: str | None) -> int:
    """Tokens of a whole text, encoded in parts so that very long ones need little memory."""
    total, at = 0, 0
    while text and at < len(text):
        cut = CUT.search(text, at + PART)
        stop = cut.start() if cut else len(text)
        total += len(encoding.encode_ordinary(text[at:stop]))
        at = stop
    return total


def with_token_count(docs: DataFrame, rank_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(rank_file)
        for texts in batches:
            yield pd.Series([count_tokens(encoding, t) for t in texts], dtype="int64")

    return docs.withColumn(name, counted(F.col(text)))


def length_histogram(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """One row per encoded length, with what a context limit of that length means.

    ``documents`` have exactly ``length`` tokens; ``fitting`` documents are no longer
    than that and are the share ``quantile`` of all; ``longer`` ones exceed it.
    ``truncated_tokens`` is what remains of the corpus if every text is cut at the limit,
    and ``total_tokens`` is the whole corpus.
    """
    lengths = with_token_count(docs.select(F.col(text).alias("text")), rank_file, "text", "length")
    counts = lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents"))
    tokens = F.col("length") * F.col("documents")
    up_to = running_totals(counts, [], ["length"], {"fitting": F.col("documents"), "fitting_tokens": tokens}, inclusive=True)
    total = up_to.agg(F.max("fitting").alias("all_documents"), F.max("fitting_tokens").alias("total_tokens"))
    longer = F.col("all_documents") - F.col("fitting")
    return up_to.join(F.broadcast(total)).select(
        "length",
        "documents",
        "fitting",
        longer.alias("longer"),
        (F.col("fitting") / F.col("all_documents")).alias("quantile"),
        (F.col("fitting_tokens") + F.col("length") * longer).alias("truncated_tokens"),
        "total_tokens",
    )


def limit_report(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For any context limits, documents that fit, documents cut, and tokens kept.

    Works from the histogram alone: the row of the greatest length within the limit
    holds all sums that the limit needs.
    """
    spark = histogram.sparkSession
    asked = spark.createDataFrame([(int(x),) for x in limits], "context_limit long")
    whole = histogram.agg(F.sum("documents").alias("n"), F.sum(F.col("length") * F.col("documents")).alias("all_tokens"))
    rows = histogram.join(F.broadcast(asked), F.col("length") <= F.col("context_limit"))
    fits = rows.groupBy("context_limit").agg(F.sum("documents").alias("fitting"), F.sum(F.col("length") * F.col("documents")).alias("kept"))
    fitting, kept = F.coalesce("fitting", F.lit(0)), F.coalesce("kept", F.lit(0))
    return asked.join(F.broadcast(whole)).join(fits, "context_limit", "left").select(
        "context_limit",
        fitting.alias("fitting"),
        (F.coalesce("n", F.lit(0)) - fitting).alias("cut"),
        (kept + F.col("context_limit") * (F.coalesce("n", F.lit(0)) - fitting)).alias("kept_tokens"),
        F.coalesce("all_tokens", F.lit(0)).alias("total_tokens"),
    )
