"""Report tables: profiles of columns, label rates by dimension, rankings and distributions.

Wide summaries are single-pass aggregates (partial aggregation on every
executor, one small row at the end) rather than unpivot-then-group plans that
would funnel each column through one task. Exact quantiles come from counts of distinct values and interpolate
linearly between order statistics.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.ordering import running_totals
from mailsift.operators.quantiles import exact_quantiles
from mailsift.operators.splits import long_features


def profile_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: nulls, distinct, non-zero, mean, sample std, min, quartiles, max."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count_if(x.isNull()).alias(f"n{i}"),
            F.count_if(x != 0).alias(f"z{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs).first()
    found = exact_quantiles(long_features(df.select(*cols), cols, []), ["feature"], "value", [0.25, 0.5, 0.75])
    known = {r["feature"]: (r["distinct_values"], r["quantiles"]) for r in found.collect()}  # one row for each column
    data = [
        (
            c,
            row[f"n{i}"],
            known.get(c, (0, None))[0],
            row[f"z{i}"],
            row[f"m{i}"],
            row[f"s{i}"],
            row[f"lo{i}"],
            *(known[c][1] if c in known else (None, None, None)),
            row[f"hi{i}"],
        )
        for i, c in enumerate(cols)
    ]
    schema = (
        "column_name string, nulls bigint, distinct bigint, nonzero bigint, mean double, std double, "
        "min double, q1 double, median double, q3 double, max double"
    )
    return df.sparkSession.createDataFrame(data, schema)


def label_distribution(m: DataFrame) -> DataFrame:
    counts = m.groupBy("label").agg(F.count(F.lit(1)).alias("messages"))
    total = F.sum("messages").over(Window.partitionBy(F.lit(0)))
    return counts.select("label", F.col("messages").cast("long"), (100.0 * F.col("messages") / total).alias("percent"))


LABEL_RATE_DIMENSIONS = ["timezone_region", "timezone_offset", "year", "month", "weekday", "is_weekend", "hour"]


def label_rate_by(cal: DataFrame, dims: list[str] = LABEL_RATE_DIMENSIONS) -> DataFrame:
    """Total, spam, ham and rate for every value of every dimension, in one scan; hours 0-23 always present."""
    pairs = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d).cast("string"), F.lit("null")).alias("value"))
            for d in dims
        ]
    )
    exploded = cal.select(F.explode(pairs).alias("p"), "label").select("p.dimension", "p.value", "label")
    counts = exploded.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("total"), F.sum("label").alias("spam")
    )
    if "hour" in dims:
        spark = cal.sparkSession
        hours = spark.range(24).select(F.lit("hour").alias("dimension"), F.col("id").cast("string").alias("value"))
        counts = counts.join(hours, ["dimension", "value"], "full")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    spam = F.coalesce(F.col("spam"), F.lit(0)).cast("long")
    return counts.select(
        "dimension",
        "value",
        total.alias("total"),
        spam.alias("spam"),
        (total - spam).alias("ham"),
        F.when(total > 0, spam / total).otherwise(F.lit(0.0)).alias("spam_rate"),
    )


def label_rate_pivot(cal: DataFrame, row: str = "timezone_region", col: str = "hour", values=range(24)) -> DataFrame:
    """Volume and spam rate for every (row value present, column value) cell, zeros when empty."""
    counts = cal.groupBy(row, col).agg(F.count(F.lit(1)).alias("messages"), F.sum("label").alias("_spam"))
    rows = cal.select(row).distinct()
    grid = rows.select(row, F.explode(F.array(*[F.lit(v) for v in values])).alias(col))
    out = grid.join(counts, [row, col], "left")
    msgs = F.coalesce(F.col("messages"), F.lit(0)).cast("long")
    return out.select(
        row,
        F.col(col).cast("int").alias(col),
        msgs.alias("messages"),
        F.when(msgs > 0, F.col("_spam") / msgs).otherwise(F.lit(0.0)).alias("spam_rate"),
    )


def rank_segments(pivot: DataFrame, k: int = 10, min_count: int = 100, per_region: int = 3) -> DataFrame:
    """Riskiest supported region-hour cells, and the busiest hours of each region."""
    risky = (
        pivot.filter(F.col("messages") >= min_count)
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(F.lit(0)).orderBy(
                    F.col("spam_rate").desc(), F.col("messages").desc(), F.col("timezone_region"), F.col("hour")
                )
            ),
        )
        .filter(F.col("rank") <= k)
        .withColumn("kind", F.lit("riskiest"))
    )
    busy = (
        pivot.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("timezone_region").orderBy(F.col("messages").desc(), F.col("hour"))),
        )
        .filter(F.col("rank") <= per_region)
        .withColumn("kind", F.lit("busiest_hours"))
    )
    cols = ["kind", "timezone_region", "hour", F.col("rank").cast("int").alias("rank"), "messages", "spam_rate"]
    return risky.select(*cols).unionByName(busy.select(*cols))


def temporal_concentration(cal: DataFrame, band_years: int = 5, k: int = 5) -> DataFrame:
    """Share per year band and per month, and the share of the busiest month held by its k busiest days."""
    total = cal.count()
    band_lo = F.floor(F.col("year") / band_years) * band_years
    band = F.concat(band_lo.cast("string"), F.lit("-"), (band_lo + band_years - 1).cast("string"))
    bands = cal.groupBy(band.alias("key")).agg(F.count(F.lit(1)).alias("messages")).withColumn("kind", F.lit("year_band"))
    months = cal.groupBy(F.date_format("date", "yyyy-MM").alias("key")).agg(F.count(F.lit(1)).alias("messages")).withColumn(
        "kind", F.lit("month")
    )
    busiest = months.orderBy(F.col("messages").desc(), F.col("key")).limit(1).select(F.col("key").alias("_m"), F.col("messages").alias("_mm"))
    days = (
        cal.withColumn("_m", F.date_format("date", "yyyy-MM"))
        .join(busiest, "_m")
        .groupBy("_m", "_mm", F.to_date("date").alias("_d"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    top = (
        days.withColumn("_r", F.row_number().over(Window.partitionBy("_m").orderBy(F.col("c").desc(), F.col("_d"))))
        .filter(F.col("_r") <= k)
        .groupBy("_m", "_mm")
        .agg(F.sum("c").alias("messages"))
        .select(
            F.lit(f"top{k}_days_of_busiest_month").alias("kind"),
            F.col("_m").alias("key"),
            F.col("messages"),
            (F.col("messages") / F.col("_mm")).alias("share"),
        )
    )
    parts = bands.unionByName(months).select(
        "kind", "key", "messages", (F.col("messages") / F.lit(max(total, 1))).alias("share")
    )
    return parts.unionByName(top).select("kind", "key", F.col("messages").cast("long"), "share")


def sender_volume_report(summary: DataFrame) -> DataFrame:
    """Per sender class: senders, and mean, median and most messages, with the share of single-use senders."""
    cls = F.when(F.col("is_spammer") == 1, "spammer").otherwise("legit").alias("sender_class")
    classed = summary.select(cls, "messages")
    medians = exact_quantiles(classed, ["sender_class"], "messages", [0.5]).select("sender_class", F.col("quantiles")[0].alias("median_messages"))
    report = classed.groupBy("sender_class").agg(
        F.count(F.lit(1)).alias("senders"),
        F.avg("messages").alias("mean_messages"),
        F.max("messages").cast("long").alias("max_messages"),
        F.avg((F.col("messages") == 1).cast("double")).alias("single_use_share"),
    )
    return report.join(medians, "sender_class").select("sender_class", "senders", "mean_messages", "median_messages", "max_messages", "single_use_share")


def gap_report(seq: DataFrame, summary: DataFrame) -> DataFrame:
    """Per sender class: gap count, mean, median, shares under thresholds and counts per band."""
    cls = F.when(F.col("is_spammer") == 1, "spammer").otherwise("legit").alias("sender_class")
    gaps = seq.filter(F.col("gap").isNotNull()).join(summary.select("sender", cls), "sender")
    g = F.col("gap")
    medians = exact_quantiles(gaps, ["sender_class"], "gap", [0.5]).select("sender_class", F.col("quantiles")[0].alias("median_gap"))
    report = gaps.groupBy("sender_class").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg(g).alias("mean_gap"),
        F.avg((g < 1).cast("double")).alias("share_lt1"),
        F.avg((g < 5).cast("double")).alias("share_lt5"),
        F.avg((g < 10).cast("double")).alias("share_lt10"),
        F.avg((g < 30).cast("double")).alias("share_lt30"),
        F.avg((g < 60).cast("double")).alias("share_lt60"),
        F.avg((g > 10).cast("double")).alias("share_gt10"),
        F.count_if((g >= 60) & (g < 1440)).alias("band_1_24h"),
        F.count_if((g >= 1440) & (g < 10080)).alias("band_24_168h"),
    )
    others = [c for c in report.columns if c not in ("sender_class", "gaps", "mean_gap")]
    return report.join(medians, "sender_class").select("sender_class", "gaps", "mean_gap", "median_gap", *others)


def behavior_cohorts(profile: DataFrame) -> DataFrame:
    """Size and spam share of behaviour cohorts among senders."""
    flags = {
        "burst_sender": F.col("burst_sender") == 1,
        "campaign_sender": F.col("campaign_count") > 0,
        "single_campaign": F.col("single_campaign") == 1,
        "hit_and_run": F.col("hit_and_run") == 1,
        "minute0_automation": F.col("minute0_share") > 0.8,
        "low_hour_entropy": F.col("hour_entropy") < 0.5,
        "round_minute_automation": F.col("round_minute_share") > 0.9,
    }
    total = profile.count()
    rows = profile.select(
        "is_spammer",
        F.explode(F.array(*[F.struct(F.lit(k).alias("cohort"), F.coalesce(v, F.lit(False)).alias("on")) for k, v in flags.items()])).alias("f"),
    ).filter(F.col("f.on"))
    out = rows.groupBy(F.col("f.cohort").alias("cohort")).agg(
        F.count(F.lit(1)).alias("senders"), F.avg("is_spammer").alias("spam_share")
    )
    grid = profile.sparkSession.createDataFrame([(k,) for k in flags], "cohort string")
    out = grid.join(out, "cohort", "left")
    return out.select(
        "cohort",
        F.coalesce(F.col("senders"), F.lit(0)).cast("long").alias("senders"),
        (F.coalesce(F.col("senders"), F.lit(0)) / F.lit(max(total, 1))).alias("sender_share"),
        "spam_share",
    )


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Count and share per label in equal-width bins from min to max (last bin closed)."""
    lo, hi = df.agg(F.min(col).cast("double"), F.max(col).cast("double")).first()
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "label int, bin int, lo double, hi double, count bigint, share double")
    nb = 1 if hi == lo else bins
    width = (hi - lo) / nb if hi > lo else 0.0
    b = F.lit(0) if width == 0 else F.least(F.floor((F.col(col) - lo) / width), F.lit(nb - 1)).cast("int")
    counts = df.groupBy("label", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    labels = df.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    grid = labels.select("label", "_n", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("bin"))
    out = grid.join(counts, ["label", "bin"], "left")
    c = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select(
        "label",
        F.col("bin").cast("int"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
        c.alias("count"),
        (c / F.col("_n")).alias("share"),
    )


def ecdf(df: DataFrame, col: str) -> DataFrame:
    """Empirical cumulative share per label at each distinct value."""
    counts = df.groupBy("label", F.col(col).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("c"))
    cum = running_totals(counts, ["label"], ["value"], sums={"_cum": F.col("c")}, inclusive=True)
    sizes = df.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    return cum.join(F.broadcast(sizes), "label").select("label", "value", (F.col("_cum") / F.col("_n")).alias("cum_share"))


def density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per label (Scott bandwidth) on a grid over the overall range."""
    x = F.col(col).cast("double")
    lo, hi = df.agg(F.min(x), F.max(x)).first()
    stats = df.groupBy("label").agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(x).alias("_s"))
    vals = df.groupBy("label", x.alias("x")).agg(F.count(F.lit(1)).alias("c"))
    step = (hi - lo) / (points - 1) if points > 1 and hi is not None else 0.0
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    ex = vals.join(F.broadcast(stats), "label").select(
        "label", "x", "c", "_n", "_s", F.explode(grid).alias("point_index")
    )
    h = F.col("_s") * F.pow(F.col("_n"), -0.2)
    pt = F.lit(lo) + F.col("point_index") * F.lit(step)
    z = (pt - F.col("x")) / h
    kern = F.col("c") * F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    out = ex.groupBy("label", "point_index", "_n", "_s").agg(F.sum(kern).alias("_k"))
    return out.select(
        "label",
        F.col("point_index").cast("int"),
        (F.lit(lo) + F.col("point_index") * F.lit(step)).alias("point"),
        F.when((F.col("_s") > 0), F.col("_k") / (F.col("_n") * F.col("_s") * F.pow(F.col("_n"), -0.2))).alias("density"),
    )


def winsorize(df: DataFrame, col: str, q: float = 0.99, by: str = "label") -> DataFrame:
    """Clip a feature at its per-class ``q`` percentile (linear interpolation)."""
    caps = exact_quantiles(df, [by], col, [q]).select(by, F.col("quantiles")[0].alias("_cap"))
    return df.join(F.broadcast(caps), by).select(
        "email_id", by, F.least(F.col(col).cast("double"), F.col("_cap")).alias("clipped")
    )


def compare_classes(df: DataFrame, features: list[str], high: float = 1.2, low: float = 0.8) -> DataFrame:
    """Per feature: mean, median, std, min, max per class, difference, ratio, verdict and rank."""
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        for c, tag in ((1, "spam"), (0, "ham")):
            xc = F.when(F.col("label") == c, x)
            aggs += [
                F.avg(xc).alias(f"{tag}_mean{i}"),
                F.stddev_samp(xc).alias(f"{tag}_std{i}"),
                F.min(xc).alias(f"{tag}_min{i}"),
                F.max(xc).alias(f"{tag}_max{i}"),
            ]
    row = df.agg(*aggs).first().asDict()
    medians = exact_quantiles(long_features(df, features, "label"), ["label", "feature"], "value", [0.5])
    middle = {(r["label"], r["feature"]): r["quantiles"][0] for r in medians.collect()}  # two rows for each feature
    for i, f in enumerate(features):
        row |= {f"spam_median{i}": middle.get((1, f)), f"ham_median{i}": middle.get((0, f))}
    rows = []
    for i, f in enumerate(features):
        vals = {k: row[f"{k}{i}"] for k in (
            "spam_mean", "spam_median", "spam_std", "spam_min", "spam_max",
            "ham_mean", "ham_median", "ham_std", "ham_min", "ham_max")}
        vals = {k: (float(v) if v is not None else None) for k, v in vals.items()}
        sm, hm = vals["spam_mean"], vals["ham_mean"]
        diff = sm - hm if sm is not None and hm is not None else None
        ratio = sm / hm if sm is not None and hm else None
        verdict = "similar" if ratio is None else "higher_in_spam" if ratio > high else "lower_in_spam" if ratio < low else "similar"
        rows.append([f, *vals.values(), diff, ratio, verdict])
    order = sorted(rows, key=lambda r: (r[12] is None, -abs(r[12] - 1) if r[12] is not None else 0.0, r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(order)}
    data = [tuple(r) + (ranks[r[0]],) for r in rows]
    schema = (
        "feature string, spam_mean double, spam_median double, spam_std double, spam_min double, spam_max double, "
        "ham_mean double, ham_median double, ham_std double, ham_min double, ham_max double, diff double, "
        "ratio double, verdict string, rank int"
    )
    return df.sparkSession.createDataFrame(data, schema)
