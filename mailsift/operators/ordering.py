"""Exact running totals that never put a whole key, or the whole table, on one task.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task, and a window with no key sends the whole table there. Mail data is
skewed (one bulk sender can own a large share of all rows), so the history
operators use :func:`running_totals` instead:

1. range-partition the rows on ``(keys, order)`` into ``buckets`` contiguous
   slices and remember the slice number (a hot key spans several slices);
2. total each ``(key, slice)`` - a small table of at most keys + buckets rows;
3. running totals over that small table give each slice its starting offset;
4. a window inside ``(key, slice)`` finishes the job.

Every step is balanced by construction, and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.session import cut_lineage

MESSAGE_ORDER = ("utc_date", "email_id")


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return int(buckets)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions") or 200)


def running_totals(
    df: DataFrame,
    keys: list[str] | tuple[str, ...],
    order: list[str] | tuple[str, ...],
    sums: dict[str, Column] | None = None,
    lags: dict[str, Column] | None = None,
    maxes: dict[str, Column] | None = None,
    inclusive: bool = False,
    buckets: int | None = None,
    checkpoint: bool = True,
) -> DataFrame:
    """Add running sums (and previous-row values) per key along a total order.

    ``sums`` maps an output name to a numeric column; the output is the sum over
    rows of the same key strictly before the row (``inclusive`` adds the row
    itself); it is 0 when nothing precedes. ``lags`` maps an output name to a
    column whose value at the previous row of the key is returned (null for the
    key's first row). ``maxes`` maps an output name to a column whose running
    maximum over the same frame as ``sums`` is returned (null if none). ``order`` must be a total order (end it with a unique id).
    Pass a narrow frame: the bucketed rows are checkpointed so both uses of the
    slice number see the same assignment.
    """
    keys = list(keys)
    order = list(order)
    sums = dict(sums or {})
    lags = dict(lags or {})
    maxes = dict(maxes or {})
    n = _bucket_count(df, buckets)

    extra = [c.alias(f"__s_{name}") for name, c in sums.items()]
    extra += [c.alias(f"__l_{name}") for name, c in lags.items()]
    extra += [c.alias(f"__m_{name}") for name, c in maxes.items()]
    base = df.select("*", *extra)
    sliced = base.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys + order])
    sliced = sliced.withColumn("__b", F.spark_partition_id())
    if checkpoint:
        sliced = cut_lineage(sliced)

    order_struct = F.struct(*[F.col(c) for c in order])
    aggs = [F.sum(f"__s_{name}").alias(f"__t_{name}") for name in sums]
    aggs += [F.max_by(f"__l_{name}", order_struct).alias(f"__e_{name}") for name in lags]
    aggs += [F.max(f"__m_{name}").alias(f"__x_{name}") for name in maxes]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("__rows")]
    totals = sliced.groupBy(*keys, "__b").agg(*aggs)

    wk = Window.partitionBy(*keys).orderBy("__b") if keys else Window.orderBy("__b")
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"__k_{i}") for i, k in enumerate(keys)],
        F.col("__b").alias("__ob"),
        *[F.sum(f"__t_{name}").over(before).alias(f"__o_{name}") for name in sums],
        *[F.lag(f"__e_{name}").over(wk).alias(f"__p_{name}") for name in lags],
        *[F.max(f"__x_{name}").over(before).alias(f"__q_{name}") for name in maxes],
    )
    cond = [sliced[k].eqNullSafe(offsets[f"__k_{i}"]) for i, k in enumerate(keys)]
    cond.append(sliced["__b"] == offsets["__ob"])
    joined = sliced.join(offsets, cond, "inner")

    wr = Window.partitionBy(*keys, "__b").orderBy(*order)
    frame = wr.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    out = joined
    for name in sums:
        inner = F.coalesce(F.sum(f"__s_{name}").over(frame), F.lit(0))
        out = out.withColumn(name, F.coalesce(F.col(f"__o_{name}"), F.lit(0)) + inner)
    for name in maxes:
        inner = F.max(f"__m_{name}").over(frame)
        out = out.withColumn(name, F.greatest(F.col(f"__q_{name}"), inner))
    if lags:
        first = F.row_number().over(wr) == 1
        for name in lags:
            out = out.withColumn(
                name, F.when(first, F.col(f"__p_{name}")).otherwise(F.lag(f"__l_{name}").over(wr))
            )
    keep = [c for c in df.columns] + list(sums) + list(lags) + list(maxes)
    return out.select(*keep)


def global_rank(df: DataFrame, order=MESSAGE_ORDER, name: str = "row_index", buckets=None) -> DataFrame:
    """0-based position of each row in a total order, computed without a single-task window."""
    return running_totals(df, [], order, sums={name: F.lit(1).cast("long")}, buckets=buckets)
