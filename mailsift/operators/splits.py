"""Train/test splits, samples, scaling and category encoding.

Random assignments use a portable hash of ``(id, seed)`` ranked within each
class, so a rerun with the same seed gives the same split on any cluster
size, and class shares are exact to one row. Ranks come from
:func:`running_totals`, so a large class never lands on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.operators.ordering import MESSAGE_ORDER, global_rank, running_totals
from mailsift.session import cut_lineage


def _hash_rank(df: DataFrame, id_col: str, class_col: str, seed: int) -> DataFrame:
    """1-based rank of each row within its class by a seeded hash of its id."""
    h = F.xxhash64(F.col(id_col).cast("string"), F.lit(int(seed)))
    ranked = running_totals(
        df.withColumn("_h", h), [class_col], ["_h", id_col], sums={"_r": F.lit(1).cast("long")}, inclusive=True
    )
    sizes = df.groupBy(class_col).agg(F.count(F.lit(1)).alias("_n"))
    return ranked.join(F.broadcast(sizes), class_col).drop("_h")


def smallest_hashes(df: DataFrame, rows: int, key: str = "email_id") -> DataFrame:
    """The ``rows`` rows with the smallest hashes of their key, in that order.

    A sort with a limit sends so many rows from every task. Counts per range of hashes tell first which rows can
    be among them, so little more than the result leaves the tasks.
    """
    code = F.xxhash64(key)
    return _lowest_ranges(df, rows, code).orderBy(code, key).limit(rows)


def _lowest_ranges(df: DataFrame, rows: int, code: Column) -> DataFrame:
    """The rows in the lowest of 4,096 ranges of hashes that hold ``rows`` rows together."""
    part, taken = F.shiftright(code, 52), 0
    for at, n in df.groupBy(part.alias("part")).count().orderBy("part").collect():
        taken += n
        if taken >= rows:
            return df.filter(part <= at)
    return df


def with_chronological_split(m: DataFrame, fraction: float = 0.8) -> DataFrame:
    """The messages with the ``split`` of :func:`chronological_split`, found without moving them.

    The first test message is looked up once; all others are compared with it where they are.
    """
    place = F.struct(*MESSAGE_ORDER)
    first = global_rank(m.select(*MESSAGE_ORDER)).filter(F.col("row_index") == int(fraction * m.count()))
    first = cut_lineage(first.select(place.alias("_first")))  # one row, or none if all are train
    is_train = F.col("_first").isNull() | (place < F.col("_first"))
    marked = m.join(F.broadcast(first), F.lit(True), "left").withColumn("split", F.when(is_train, "train").otherwise("test"))
    return marked.drop("_first")


def chronological_split(m: DataFrame, fraction: float = 0.8) -> DataFrame:
    """The first ``floor(fraction * n)`` messages by ``(utc_date, email_id)`` are train."""
    n = m.count()
    cut = int(fraction * n)
    ranked = global_rank(m.select("email_id", "utc_date"))
    return ranked.select(
        "email_id", F.when(F.col("row_index") < cut, "train").otherwise("test").alias("split")
    )


def stratified_split(m: DataFrame, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Class-preserving random split; each label's train count is round(fraction * its rows)."""
    ranked = _hash_rank(m.select("email_id", "label"), "email_id", "label", seed)
    train = F.col("_r") <= F.round(F.col("_n") * fraction)
    return ranked.select("email_id", "label", F.when(train, "train").otherwise("test").alias("split"))


def three_way_split(m: DataFrame, shares=(0.8, 0.1, 0.1), seed: int = 42) -> DataFrame:
    """Class-preserving train/validation/test split in the given shares."""
    ranked = _hash_rank(m.select("email_id", "label"), "email_id", "label", seed)
    a = F.round(F.col("_n") * shares[0])
    b = F.round(F.col("_n") * (shares[0] + shares[1]))
    split = F.when(F.col("_r") <= a, "train").when(F.col("_r") <= b, "validation").otherwise("test")
    return ranked.select("email_id", "label", split.alias("split"))


def sender_split(m: DataFrame, senders: DataFrame, fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Split senders per class so that no sender has messages in both sets."""
    ranked = _hash_rank(senders.select("sender", "is_spammer"), "sender", "is_spammer", seed)
    assign = ranked.select(
        "sender", F.when(F.col("_r") <= F.round(F.col("_n") * fraction), "train").otherwise("test").alias("split")
    )
    rows = m.select("email_id", "sender").join(assign, "sender")
    overlap = (
        rows.groupBy("sender").agg(F.countDistinct("split").alias("_k")).filter(F.col("_k") > 1).count()
    )
    return rows.select("email_id", "sender", "split", F.lit(overlap).cast("long").alias("overlap_senders"))


def balanced_sample(m: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """At most ``n`` rows per label, chosen by a seeded hash."""
    ranked = _hash_rank(m.select("email_id", "label"), "email_id", "label", seed)
    return ranked.filter(F.col("_r") <= n).select("email_id", "label")


def long_features(df: DataFrame, features: list[str], id_col: str | list[str] = "email_id") -> DataFrame:
    """Unpivot feature columns into ``(id, feature, value DOUBLE)`` rows; ``id_col`` may name any number of columns to carry along."""
    ids = [id_col] if isinstance(id_col, str) else id_col
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in features])
    return cast.unpivot(ids, features, "feature", "value")


def scale_features(
    df: DataFrame, split: DataFrame, features: list[str], method: str = "standard"
) -> DataFrame:
    """Scale features with statistics of the train rows; long ``(email_id, feature, scaled)``.

    ``standard``: (x - mean) / population std, 0 when the std is 0.
    ``minmax``: (x - min) / (max - min), 0 when constant.
    """
    values = long_features(df, features)
    train = values.join(split.filter(F.col("split") == "train").select("email_id"), "email_id", "left_semi")
    stats = train.groupBy("feature").agg(
        F.avg("value").alias("_mean"),
        F.stddev_pop("value").alias("_std"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
    )
    joined = values.join(F.broadcast(stats), "feature", "left")
    if method == "minmax":
        rng = F.col("_max") - F.col("_min")
        scaled = F.when(rng > 0, (F.col("value") - F.col("_min")) / rng).otherwise(F.lit(0.0))
    else:
        scaled = F.when(F.col("_std") > 0, (F.col("value") - F.col("_mean")) / F.col("_std")).otherwise(F.lit(0.0))
    return joined.select("email_id", "feature", scaled.cast("double").alias("scaled"))


def wide_scaled(df: DataFrame, split: DataFrame, features: list[str]) -> DataFrame:
    """Standard-scaled features as columns, one row per message."""
    cast = df.select("email_id", *[F.col(c).cast("double").alias(c) for c in features])
    train = cast.join(split.filter(F.col("split") == "train").select("email_id"), "email_id", "left_semi")
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    stats = train.agg(*aggs).first()
    cols = []
    for c in features:
        mean, std = stats[f"{c}__m"], stats[f"{c}__s"]
        if mean is None or not std:
            cols.append(F.lit(0.0).alias(c))
        else:
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(std)).alias(c))
    return cast.select("email_id", *cols)


def encode_category(df: DataFrame, col: str, id_col: str = "email_id", code_name: str = "region_code") -> DataFrame:
    """Alphabetical 0-based code and a one-hot array over the distinct values present.

    A null value has a null code and nulls for its array. Each array is as long as the number of distinct values.
    """
    values = df.filter(F.col(col).isNotNull()).select(F.col(col).alias("_value")).distinct()
    size = values.count()
    codes = values.agg(F.array_sort(F.collect_set("_value")).alias("_all")).select(F.posexplode("_all").alias("_code", "_value"))
    places = F.sequence(F.lit(0), F.lit(size - 1)) if size else F.array().cast("array<int>")
    one_hot = F.transform(places, lambda place: (place == F.col("_code")).cast("int"))
    return df.join(codes, df[col] == codes["_value"], "left").select(df[id_col], F.col("_code").cast("int").alias(code_name), one_hot.alias("one_hot"))


__all__ = [
    "MESSAGE_ORDER",
    "chronological_split",
    "stratified_split",
    "three_way_split",
    "sender_split",
    "balanced_sample",
    "long_features",
    "scale_features",
    "wide_scaled",
    "encode_category",
    "sanitize_numeric",
    "row_feature_sum",
]


def sanitize_numeric(df: DataFrame, cols: list[str], defaults: dict[str, float] | None = None) -> DataFrame:
    """Null, NaN and infinite values become 0, or the column's default (e.g. hour 12, weekday 2)."""
    defaults = defaults or {}
    out = df
    for c in cols:
        x = F.col(c).cast("double")
        bad = x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        out = out.withColumn(c, F.when(bad, F.lit(float(defaults.get(c, 0.0)))).otherwise(x))
    return out


def row_feature_sum(df: DataFrame, cols: list[str], name: str = "feature_sum") -> DataFrame:
    """Row-wise sum of numeric columns, skipping nulls (0 when all are null)."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return df.withColumn(name, total)
