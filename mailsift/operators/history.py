"""Point-in-time history features: each message sees only messages before it.

The order is ``(utc_date, email_id)`` throughout, so a later message at the
same second sees the earlier one. All running quantities are computed with
:func:`mailsift.operators.ordering.running_totals`, which stays balanced when
one sender or domain owns a large share of the rows.

The as-of operators (training history strictly before a timestamp) are
expressed the same way: training rows become ``+1`` events and every message
becomes a probe that sorts before events at its own timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.addresses import sender_domain
from mailsift.operators.ordering import MESSAGE_ORDER, running_totals



def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970 of a zone-less timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)


def _rate(num: Column, den: Column, default: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(default)


def with_global_prior(m: DataFrame, buckets=None) -> DataFrame:
    """Add ``prior`` = mean label of all earlier messages (0 for the first)."""
    out = running_totals(
        m,
        [],
        MESSAGE_ORDER,
        sums={"_gn": F.lit(1).cast("long"), "_gs": F.col("label").cast("long")},
        buckets=buckets,
    )
    return out.withColumn("prior", _rate(F.col("_gs"), F.col("_gn"), F.lit(0.0)).cast("double")).drop(
        "_gn", "_gs"
    )


def pit_global_prior(m: DataFrame) -> DataFrame:
    return with_global_prior(m.select("email_id", "utc_date", "label")).select("email_id", "prior")


def pit_sender_history(m: DataFrame, cold_start: str = "prior", baseline: float = 0.0) -> DataFrame:
    """Earlier count, spam count and spam rate of the sender; first-message flag.

    ``cold_start``: ``prior`` (the running global prior), ``zero`` or
    ``baseline`` (a supplied constant) for a sender's first message.
    """
    base = m.select("email_id", "sender", "utc_date", "label")
    if cold_start == "prior":
        base = with_global_prior(base)
        default = F.col("prior")
    elif cold_start == "baseline":
        default = F.lit(float(baseline))
    else:
        default = F.lit(0.0)
    out = running_totals(
        base,
        ["sender"],
        MESSAGE_ORDER,
        sums={"prior_count": F.lit(1).cast("long"), "prior_spam_count": F.col("label").cast("long")},
    )
    return out.select(
        "email_id",
        "sender",
        F.col("prior_count").cast("long"),
        F.col("prior_spam_count").cast("long"),
        _rate(F.col("prior_spam_count"), F.col("prior_count"), default).cast("double").alias("prior_spam_rate"),
        (F.col("prior_count") == 0).cast("int").alias("is_first_message"),
    )


def pit_sender_gaps(m: DataFrame, first_gap: float = -1.0, include_first: bool = True) -> DataFrame:
    """Seconds since the sender's previous message, spread of gaps so far, days since the first.

    The first message's gap is ``first_gap``; with ``include_first`` it takes
    part in the running sample standard deviation (the default).
    """
    base = m.select("email_id", "sender", "utc_date", epoch_micros(F.col("utc_date")).alias("_us"))
    lagged = running_totals(base, ["sender"], MESSAGE_ORDER, lags={"_prev": F.col("_us")})
    gap = F.when(F.col("_prev").isNull(), F.lit(first_gap)).otherwise((F.col("_us") - F.col("_prev")) / 1e6)
    lagged = lagged.withColumn("gap_seconds", gap.cast("double"))
    counted = F.when(F.col("_prev").isNotNull() | F.lit(include_first), F.lit(1.0)).otherwise(F.lit(0.0))
    value = F.when(counted > 0, F.col("gap_seconds")).otherwise(F.lit(0.0))
    acc = running_totals(
        lagged,
        ["sender"],
        MESSAGE_ORDER,
        sums={"_n": counted, "_s": value, "_q": value * value, "_span": F.coalesce(F.col("_us") - F.col("_prev"), F.lit(0))},
        inclusive=True,
    )
    n, s, q = F.col("_n"), F.col("_s"), F.col("_q")
    var = F.greatest((q - s * s / n) / (n - 1), F.lit(0.0))
    return acc.select(
        "email_id",
        "gap_seconds",
        F.when(n >= 2, F.sqrt(var)).otherwise(F.lit(0.0)).alias("gap_std"),
        (F.col("_span") / 1e6 / 86400.0).alias("days_since_first"),
    )


def pit_key_risk(df: DataFrame, key_cols: list[str], name: str) -> DataFrame:
    """Mean label of earlier rows with the same key value; the running prior when none."""
    out = running_totals(
        df,
        key_cols,
        MESSAGE_ORDER,
        sums={"_kn": F.lit(1).cast("long"), "_ks": F.col("label").cast("long")},
    )
    return out.withColumn(name, _rate(F.col("_ks"), F.col("_kn"), F.col("prior")).cast("double")).drop("_kn", "_ks")


def pit_risk_scores(cal: DataFrame) -> DataFrame:
    """Hour, weekday, region and region-hour risk from earlier messages only."""
    base = with_global_prior(cal.select("email_id", "utc_date", "label", "hour", "weekday", "timezone_region"))
    base = pit_key_risk(base, ["hour"], "hour_risk")
    base = pit_key_risk(base, ["weekday"], "weekday_risk")
    base = pit_key_risk(base, ["timezone_region"], "region_risk")
    base = pit_key_risk(base, ["timezone_region", "hour"], "region_hour_risk")
    return base.select("email_id", "hour_risk", "weekday_risk", "region_risk", "region_hour_risk")


def pit_domain_reputation(m: DataFrame, suspicious: float = 0.7, rare: int = 5) -> DataFrame:
    """Earlier count and spam rate of the sender's domain, with suspicious and rare flags."""
    base = m.select("email_id", "utc_date", "label", sender_domain(F.col("sender")).alias("sender_domain"))
    base = with_global_prior(base)
    out = running_totals(
        base,
        ["sender_domain"],
        MESSAGE_ORDER,
        sums={"domain_count": F.lit(1).cast("long"), "_ds": F.col("label").cast("long")},
    )
    rate = _rate(F.col("_ds"), F.col("domain_count"), F.col("prior")).cast("double")
    return out.select(
        "email_id",
        "sender_domain",
        F.col("domain_count").cast("long"),
        rate.alias("domain_spam_rate"),
        (rate > suspicious).cast("int").alias("domain_suspicious"),
        (F.col("domain_count") <= rare).cast("int").alias("domain_rare"),
    )


def _asof(m: DataFrame, train: DataFrame, key: str) -> DataFrame:
    """Per message: count, spam and latest time of training rows of its key strictly earlier."""
    probes = m.select(
        key, "utc_date", F.lit(0).alias("_kind"), "email_id", F.lit(0).alias("_ev"), F.lit(0).alias("_lab")
    )
    events = train.select(
        key, "utc_date", F.lit(1).alias("_kind"), "email_id", F.lit(1).alias("_ev"), F.col("label").alias("_lab")
    )
    both = probes.unionByName(events)
    out = running_totals(
        both,
        [key],
        ["utc_date", "_kind", "email_id"],
        sums={"_cnt": F.col("_ev").cast("long"), "_spam": F.col("_lab").cast("long")},
        maxes={"_last": F.when(F.col("_ev") == 1, epoch_micros(F.col("utc_date")))},
    )
    return out.filter(F.col("_kind") == 0).withColumn("_us", epoch_micros(F.col("utc_date")))


def _train_rows(m: DataFrame, split: DataFrame) -> DataFrame:
    return m.join(split.filter(F.col("split") == "train").select("email_id"), "email_id", "left_semi")


def asof_sender_history(m: DataFrame, split: DataFrame, cap_hours: float = 168.0) -> DataFrame:
    """Training history of the sender strictly before each message's timestamp."""
    base = m.select("email_id", "sender", "utc_date", "label")
    train = _train_rows(base, split)
    g = train.agg(F.avg("label")).first()[0]
    out = _asof(base, train, "sender")
    hours = (F.col("_us") - F.col("_last")) / 3.6e9
    return out.select(
        "email_id",
        F.col("_cnt").cast("long").alias("train_count"),
        _rate(F.col("_spam"), F.col("_cnt"), F.lit(float(g or 0.0))).cast("double").alias("train_spam_rate"),
        F.when(F.col("_last").isNull(), F.lit(cap_hours)).otherwise(F.least(hours, F.lit(cap_hours))).alias(
            "hours_since_last"
        ),
    )


def asof_domain_history(m: DataFrame, split: DataFrame, default_rate: float = 0.5) -> DataFrame:
    """Training history of the sender's domain strictly before each message's timestamp."""
    base = m.select("email_id", sender_domain(F.col("sender")).alias("sender_domain"), "utc_date", "label")
    train = _train_rows(base, split)
    out = _asof(base, train, "sender_domain")
    rate = _rate(F.col("_spam"), F.col("_cnt"), F.lit(default_rate)).cast("double")
    return out.select(
        "email_id",
        F.col("_cnt").cast("long").alias("domain_train_count"),
        rate.alias("domain_train_rate"),
        (rate > 0.7).cast("int").alias("suspicious"),
        (F.col("_cnt") <= 5).cast("int").alias("rare"),
    )


def target_encode(df: DataFrame, split: DataFrame, keys: dict[str, str], high_factor: float = 1.2) -> DataFrame:
    """Training label mean per key value (train mean if unseen), high-risk flag and frequency.

    ``keys`` maps an output prefix to a key column of ``df``.
    """
    train = _train_rows(df, split)
    g = float(train.agg(F.avg("label")).first()[0] or 0.0)
    out = df.select("email_id", *keys.values())
    for prefix, col in keys.items():
        stats = train.groupBy(col).agg(
            F.avg("label").alias(f"{prefix}_rate"), F.count(F.lit(1)).alias(f"{prefix}_freq")
        )
        out = out.join(stats, col, "left")
        out = out.withColumn(f"{prefix}_rate", F.coalesce(F.col(f"{prefix}_rate"), F.lit(g)).cast("double"))
        out = out.withColumn(f"{prefix}_freq", F.coalesce(F.col(f"{prefix}_freq"), F.lit(0)).cast("long"))
        out = out.withColumn(f"{prefix}_high_risk", (F.col(f"{prefix}_rate") > high_factor * g).cast("int"))
    cols = ["email_id"]
    for prefix in keys:
        cols += [f"{prefix}_rate", f"{prefix}_high_risk", f"{prefix}_freq"]
    return out.select(*cols)
