"""Exact quantiles without a column, or a busy key, in one task.

Spark's exact percentile merges all distinct values of a group in one place. Here the distinct values are counted first, and
running totals over them say which ranks each value holds. The values at the wanted ranks are then picked by an ordinary
aggregation, so a key with a third of all rows is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.ordering import running_totals
from mailsift.session import cut_lineage


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probabilities: list[float]) -> DataFrame:
    """Per key, ``rows`` and ``distinct_values`` that aren't null, and ``quantiles``, one for each probability.

    The quantile at ``p`` of ``n`` sorted values stands at position ``p * (n - 1)`` and is interpolated linearly between its
    neighbours. Rows with a null key and keys without any value are left out.
    """
    known = df.filter(F.col(value).isNotNull()).dropna(subset=keys)
    counts = cut_lineage(known.groupBy(*keys, F.col(value).cast("double").alias("_value")).agg(F.count(F.lit(1)).alias("_n")))
    sizes = counts.groupBy(*keys).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_values"))
    ranked = running_totals(counts, keys, ["_value"], sums={"_before": F.col("_n")}).join(sizes, keys)

    def at(rank):
        return F.max(F.when((F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_n")), F.col("_value")))

    wanted = []
    for p in probabilities:
        position = p * (F.col("rows") - 1)
        low, high = at(F.floor(position)), at(F.ceil(position))
        wanted.append(low + (high - low) * (position - F.floor(position)))
    return ranked.groupBy(*keys, "rows", "distinct_values").agg(F.array(*wanted).alias("quantiles"))
