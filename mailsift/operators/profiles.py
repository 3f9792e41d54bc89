"""Sender behaviour profiles over each sender's whole history (not point-in-time).

All operators start from one ordered sequence per sender, built once with
:func:`running_totals` (position and previous timestamp of every message).
"Previous", "next" and "k-th later" values are then equi-joins on the unique
key ``(sender, pos)`` and per-sender statistics are partial aggregates, so a
sender that owns a large share of the table is spread over many tasks.
Gaps are in minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.history import epoch_micros
from mailsift.operators.ordering import MESSAGE_ORDER, running_totals
from mailsift.operators.quantiles import exact_quantiles
from mailsift.session import cut_lineage

MINUTE_US = 60_000_000.0
HOUR_US = 3_600_000_000.0
DAY_US = 86_400_000_000.0

# Columns of the frequency profile that the wide sender profile takes.
FREQUENCY_COLUMNS = ["max_5", "max_60", "p95_5", "var_5", "spikiness_5", "concentration_1hr"]


def _medians(df: DataFrame, value: str, name: str) -> DataFrame:
    """Exact median of a column per sender; senders without a value are left out."""
    return exact_quantiles(df, ["sender"], value, [0.5]).select("sender", F.col("quantiles")[0].alias(name))


def sender_sequence(m: DataFrame) -> DataFrame:
    """``(email_id, sender, utc_date, label, us, pos, n, prev_us, gap)`` with gap in minutes."""
    base = m.select("email_id", "sender", "utc_date", "label", epoch_micros(F.col("utc_date")).alias("us"))
    seq = running_totals(
        base, ["sender"], MESSAGE_ORDER, sums={"pos": F.lit(1).cast("long")}, lags={"prev_us": F.col("us")}
    )
    sizes = base.groupBy("sender").agg(F.count(F.lit(1)).alias("n"))
    return seq.join(sizes, "sender").withColumn("gap", (F.col("us") - F.col("prev_us")) / MINUTE_US)


def _shifted(seq: DataFrame, k: int, cols: list[str], suffix: str) -> DataFrame:
    """Values of the row ``k`` positions later of the same sender, keyed like ``seq``."""
    return seq.select(
        "sender", (F.col("pos") - k).alias("pos"), *[F.col(c).alias(f"{c}{suffix}") for c in cols]
    )


def sender_summary(m: DataFrame, rule: str = "rate") -> DataFrame:
    """Volume, spam share, first/last seen, lifespan, rate and class per sender."""
    agg = m.groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("label").cast("long").alias("spam_count"),
        F.min("utc_date").alias("first_seen"),
        F.max("utc_date").alias("last_seen"),
        F.min_by("label", F.struct("utc_date", "email_id")).alias("_first_label"),
    )
    life = F.timestamp_diff("MICROSECOND", F.col("first_seen"), F.col("last_seen")) / DAY_US
    rate = F.col("spam_count") / F.col("messages")
    if rule == "strict":
        cls = rate > 0.8
    elif rule == "first":
        cls = F.col("_first_label") == 1
    elif rule == "mode":
        cls = rate > 0.5
    else:
        cls = rate > 0.5
    return agg.select(
        "sender",
        F.col("messages").cast("long"),
        F.col("spam_count").cast("long"),
        rate.alias("spam_rate"),
        "first_seen",
        "last_seen",
        life.alias("lifespan_days"),
        (F.col("messages") / F.greatest(life, F.lit(1.0))).alias("messages_per_day"),
        cls.cast("int").alias("is_spammer"),
    )


def sender_peak_volume(m: DataFrame) -> DataFrame:
    """Most messages in one clock hour and one day, mean per active day, active days."""
    hourly = (
        m.groupBy("sender", F.substring(F.col("utc_date").cast("string"), 1, 13).alias("h"))
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("sender")
        .agg(F.max("c").alias("max_per_hour"))
    )
    daily = (
        m.groupBy("sender", F.to_date("utc_date").alias("d"))
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("sender")
        .agg(F.max("c").alias("max_per_day"), F.avg("c").alias("mean_per_day"), F.count(F.lit(1)).alias("active_days"))
    )
    return hourly.join(daily, "sender").select(
        "sender",
        F.col("max_per_hour").cast("long"),
        F.col("max_per_day").cast("long"),
        F.col("mean_per_day").cast("double"),
        F.col("active_days").cast("long"),
    )


def sender_interarrival(seq: DataFrame, short: float = 5.0) -> DataFrame:
    """Gap mean, sample std, min, max, coefficient of variation, short-gap share and burst flag."""
    g = F.col("gap")
    agg = seq.groupBy("sender").agg(
        F.avg(g).alias("m"),
        F.stddev_samp(g).alias("s"),
        F.min(g).alias("gap_min"),
        F.max(g).alias("gap_max"),
        F.avg(F.when(g.isNotNull(), (g < short).cast("double"))).alias("short_gap_share"),
    )
    mean = F.coalesce(F.col("m"), F.lit(0.0))
    std = F.coalesce(F.col("s"), F.lit(0.0))
    return agg.select(
        "sender",
        mean.alias("gap_mean"),
        std.alias("gap_std"),
        "gap_min",
        "gap_max",
        F.when(mean > 0, std / mean).otherwise(F.lit(0.0)).alias("gap_cv"),
        "short_gap_share",
        F.coalesce((F.col("short_gap_share") > 0.5).cast("int"), F.lit(0)).alias("burst_sender"),
    )


def _entropy(df: DataFrame, col: str, name: str) -> DataFrame:
    counts = df.groupBy("sender", col).agg(F.count(F.lit(1)).alias("c"))
    return counts.groupBy("sender").agg(
        (F.log(F.sum("c")) - F.sum(F.col("c") * F.log("c")) / F.sum("c")).alias(f"{name}_entropy"),
        F.count(F.lit(1)).alias(f"distinct_{name}s"),
    )


def sender_rhythm(cal: DataFrame) -> DataFrame:
    """Hour and weekday entropy, distinct counts, consistency and day-part shares (local time)."""
    h = F.col("hour")
    shares = cal.groupBy("sender").agg(
        F.avg(((h >= 22) | (h <= 5)).cast("double")).alias("night_share"),
        F.avg(h.between(6, 8).cast("double")).alias("morning_share"),
        F.avg(h.between(9, 17).cast("double")).alias("business_share"),
        F.avg(h.between(18, 21).cast("double")).alias("evening_share"),
        F.avg((F.col("weekday") >= 5).cast("double")).alias("weekend_share"),
        F.avg((F.col("minute") == 0).cast("double")).alias("minute0_share"),
        F.avg((F.col("minute") % 5 == 0).cast("double")).alias("round_minute_share"),
    )
    hours = _entropy(cal, "hour", "hour")
    days = _entropy(cal, "weekday", "weekday")
    out = hours.join(days, "sender").join(shares, "sender")
    import math

    return out.select(
        "sender",
        F.greatest(F.col("hour_entropy"), F.lit(0.0)).alias("hour_entropy"),
        F.greatest(F.col("weekday_entropy"), F.lit(0.0)).alias("weekday_entropy"),
        F.col("distinct_hours").cast("long"),
        F.col("distinct_weekdays").cast("long"),
        (1.0 - F.greatest(F.col("hour_entropy"), F.lit(0.0)) / math.log(24)).alias("consistency"),
        "night_share",
        "morning_share",
        "business_share",
        "evening_share",
        "weekend_share",
        "minute0_share",
        "round_minute_share",
    )


def _runs(seq: DataFrame, gap: float, name: str) -> DataFrame:
    """Group consecutive messages whose gap is at most ``gap`` minutes: (sender, run, size, duration)."""
    brk = (F.col("prev_us").isNull() | (F.col("gap") > gap)).cast("long")
    tagged = running_totals(seq.select("sender", "email_id", "utc_date", "us", "prev_us", "gap"), ["sender"], MESSAGE_ORDER, sums={name: brk}, inclusive=True)
    return tagged.groupBy("sender", name).agg(
        F.count(F.lit(1)).alias("size"),
        F.min("us").alias("start_us"),
        F.max("us").alias("end_us"),
    ).withColumn("duration", (F.col("end_us") - F.col("start_us")) / MINUTE_US)


def sender_sessions(seq: DataFrame, gap: float = 60.0) -> DataFrame:
    """Sessions split where the gap exceeds ``gap`` minutes: count, sizes, lengths, gaps between."""
    s = _runs(seq, gap, "sid")
    nxt = s.select("sender", (F.col("sid") - 1).alias("sid"), F.col("start_us").alias("next_start"))
    gaps = (
        s.join(nxt, ["sender", "sid"])
        .withColumn("between", (F.col("next_start") - F.col("end_us")) / MINUTE_US)
        .groupBy("sender")
        .agg(
            F.avg("between").alias("gap_mean"),
            F.min("between").alias("gap_min"),
            F.max("between").alias("gap_max"),
            F.var_pop("between").alias("gap_var"),
        )
    )
    per = s.groupBy("sender").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("size").alias("mean_size"),
        F.max("size").alias("max_size"),
        F.avg("duration").alias("mean_length_min"),
        F.max("duration").alias("max_length_min"),
        F.max_by("size", F.struct(F.col("duration"), -F.col("sid"))).alias("longest_size"),
    )
    return per.join(gaps, "sender", "left").select(
        "sender",
        F.col("sessions").cast("long"),
        F.col("mean_size").cast("double"),
        F.col("max_size").cast("long"),
        F.col("mean_length_min").cast("double"),
        F.col("max_length_min").cast("double"),
        F.col("longest_size").cast("long"),
        "gap_mean",
        "gap_min",
        "gap_max",
        "gap_var",
    )


def sender_bursts(seq: DataFrame, burst_gap: float = 15.0, campaign_gap: float = 30.0) -> DataFrame:
    """Bursts (gap <= 15 min) and campaigns (gap <= 30 min) of 2+ messages, flags and an adaptive score."""
    b = _runs(seq, burst_gap, "bid").filter(F.col("size") >= 2)
    c = _runs(seq, campaign_gap, "cid").filter(F.col("size") >= 2)
    bursts = b.groupBy("sender").agg(
        F.count(F.lit(1)).alias("burst_count"),
        F.max("size").alias("max_burst_size"),
        F.avg("size").alias("mean_burst_size"),
        F.avg(F.when(F.col("duration") > 0, F.col("duration"))).alias("mean_burst_duration"),
        F.avg(F.when(F.col("duration") > 0, F.col("size") / F.col("duration"))).alias("burst_intensity"),
    )
    camps = c.groupBy("sender").agg(
        F.count(F.lit(1)).alias("campaign_count"), F.max("size").alias("max_campaign_size")
    )
    med = seq.groupBy("sender").agg(
        F.first("n").alias("n"),
        ((F.max("us") - F.min("us")) / MINUTE_US).alias("span_min"),
    )
    med = med.join(_medians(seq, "gap", "_med"), "sender", "left")
    thr = seq.join(med.select("sender", "_med"), "sender").withColumn(
        "_thr", F.least(F.greatest(F.col("_med") / 2.0, F.lit(5.0)), F.lit(30.0))
    )
    adaptive = thr.groupBy("sender").agg(
        F.avg(F.when(F.col("gap").isNotNull(), (F.col("gap") < F.col("_thr")).cast("double"))).alias("adaptive_score")
    )
    out = med.join(bursts, "sender", "left").join(camps, "sender", "left").join(adaptive, "sender", "left")
    small = F.col("n") <= 2
    bc = F.coalesce(F.col("burst_count"), F.lit(0))
    cc = F.coalesce(F.col("campaign_count"), F.lit(0))
    return out.select(
        "sender",
        F.when(small, F.lit(0)).otherwise(bc).cast("long").alias("burst_count"),
        F.when(small, F.col("n")).otherwise(F.coalesce(F.col("max_burst_size"), F.lit(1))).cast("long").alias("max_burst_size"),
        F.coalesce(F.col("mean_burst_size"), F.lit(0.0)).alias("mean_burst_size"),
        F.when(small, 0.0).otherwise(F.coalesce(F.col("mean_burst_duration"), F.lit(0.0))).alias("mean_burst_duration"),
        F.coalesce(F.col("burst_intensity"), F.lit(0.0)).alias("burst_intensity"),
        F.when(small, F.lit(0)).otherwise(cc).cast("long").alias("campaign_count"),
        ((bc == 1) & (F.col("max_burst_size") > 10) & ~small).cast("int").alias("single_burst"),
        ((cc == 1) & (F.col("max_campaign_size") >= 5) & (bc > 0) & ~small).cast("int").alias("single_campaign"),
        (F.col("span_min") <= 60).cast("int").alias("short_span"),
        ((F.col("n") > 10) & (F.col("span_min") < 30)).cast("int").alias("hit_and_run"),
        F.when(small, 0.0).otherwise(F.coalesce(F.col("adaptive_score"), F.lit(0.0))).alias("adaptive_score"),
    )


def sender_velocity(seq: DataFrame, window_min: float = 30.0) -> DataFrame:
    """Velocity = 2 x messages in the closed trailing window at each message, and its statistics."""
    w_us = int(window_min * MINUTE_US)
    ev = seq.select("sender", "us", F.lit(1).alias("_k"), "email_id", F.lit(1).alias("_ev"), F.lit("e").alias("_w"))
    hi = seq.select("sender", "us", F.lit(2).alias("_k"), "email_id", F.lit(0).alias("_ev"), F.lit("hi").alias("_w"))
    lo = seq.select(
        "sender", (F.col("us") - w_us).alias("us"), F.lit(0).alias("_k"), "email_id", F.lit(0).alias("_ev"), F.lit("lo").alias("_w")
    )
    rt = running_totals(ev.unionByName(hi).unionByName(lo), ["sender"], ["us", "_k", "email_id"], sums={"_c": F.col("_ev").cast("long")})
    vel = (
        rt.filter(F.col("_w") != "e")
        .groupBy("email_id")
        .agg((2 * (F.sum(F.when(F.col("_w") == "hi", F.col("_c"))) - F.sum(F.when(F.col("_w") == "lo", F.col("_c"))))).alias("velocity"))
    )
    v = seq.select("email_id", "sender", "pos", "n").join(vel, "email_id")
    v = running_totals(v, ["sender"], ["pos"], sums={"_cum": F.col("velocity").cast("long")}, inclusive=True)
    prev = _shifted(v, -1, ["velocity"], "_prev")
    stats = v.groupBy("sender").agg(
        F.first("n").alias("n"),
        F.avg("velocity").alias("velocity_mean"),
        F.max("velocity").alias("velocity_max"),
        F.var_pop("velocity").alias("velocity_var"),
        F.stddev_pop("velocity").alias("_sd"),
        F.regr_slope(F.col("velocity").cast("double"), F.col("pos").cast("double")).alias("velocity_slope"),
    )
    changes = (
        v.join(prev, ["sender", "pos"])
        .withColumn("_d", F.abs(F.col("velocity") - F.col("velocity_prev")))
        .groupBy("sender")
        .agg(F.avg("_d").alias("mean_change"), F.max("_d").alias("max_change"))
    )
    ahead = v.join(stats.select("sender", "velocity_mean", "_sd"), "sender").filter(
        (F.col("velocity") > F.col("velocity_mean") + F.col("_sd")) & (F.col("pos") < F.col("n") - 1)
    )
    last = F.least(F.col("pos") + 3, F.col("n") - 1)
    target = v.select("sender", F.col("pos").alias("_tpos"), F.col("_cum").alias("_cum_t"))
    drops = (
        ahead.withColumn("_tpos", last)
        .join(target, ["sender", "_tpos"])
        .withColumn("_next_mean", (F.col("_cum_t") - F.col("_cum")) / (F.col("_tpos") - F.col("pos")))
        .groupBy("sender")
        .agg(F.avg(F.col("velocity") - F.col("_next_mean")).alias("post_peak_drop"))
    )
    out = stats.join(changes, "sender", "left").join(drops, "sender", "left")
    small = F.col("n") <= 2
    z = F.lit(0.0)
    return out.select(
        "sender",
        F.col("velocity_mean").cast("double"),
        F.when(small, z).otherwise(F.col("velocity_max").cast("double")).alias("velocity_max"),
        F.when(small, z).otherwise(F.col("velocity_var")).alias("velocity_var"),
        F.when(small, z).otherwise(F.coalesce(F.col("mean_change"), z)).alias("mean_change"),
        F.coalesce(F.col("max_change").cast("double"), z).alias("max_change"),
        F.when(small, z).otherwise(F.coalesce(F.col("velocity_slope"), z)).alias("velocity_slope"),
        F.when(small, z).otherwise(F.coalesce(F.col("post_peak_drop"), z)).alias("post_peak_drop"),
    )


def sender_irregularity(seq: DataFrame) -> DataFrame:
    """Jitter, median absolute deviation, rhythm breaks and burstiness of gaps."""
    gaps = seq.filter(F.col("gap").isNotNull()).select("sender", "pos", "n", "gap")
    mad = _medians(gaps.join(_medians(gaps, "gap", "_med"), "sender").select("sender", F.abs(F.col("gap") - F.col("_med")).alias("_off")), "_off", "mad")
    prev = _shifted(gaps, -1, ["gap"], "_prev")
    pairs = gaps.join(prev, ["sender", "pos"])
    g, p = F.col("gap"), F.col("gap_prev")
    brk = F.when((p == 0) & (g == 0), F.lit(0)).when(p == 0, F.lit(1)).otherwise(((g > 2 * p) | (g < 0.5 * p)).cast("int"))
    breaks = pairs.groupBy("sender").agg(F.sum(brk).alias("break_count"), F.avg(brk.cast("double")).alias("break_share"))
    base = seq.groupBy("sender").agg(F.first("n").alias("n"), F.avg("gap").alias("_mu"), F.stddev_samp("gap").alias("_sd"))
    out = base.join(mad, "sender", "left").join(breaks, "sender", "left")
    small = F.col("n") <= 3
    mu = F.coalesce(F.col("_mu"), F.lit(0.0))
    sd = F.coalesce(F.col("_sd"), F.lit(0.0))
    z = F.lit(0.0)
    return out.select(
        "sender",
        F.when(small | (mu == 0), z).otherwise(sd / mu).alias("jitter"),
        F.when(small, z).otherwise(F.coalesce(F.col("mad"), z)).alias("gap_mad"),
        F.when(small, F.lit(0)).otherwise(F.coalesce(F.col("break_count"), F.lit(0))).cast("long").alias("break_count"),
        F.when(small, z).otherwise(F.coalesce(F.col("break_share"), z)).alias("break_share"),
        F.when(small | (sd + mu == 0), z).otherwise((sd - mu) / (sd + mu)).alias("burstiness"),
    )


def sender_lifecycle(seq: DataFrame, bins: int = 10, share: float = 0.8) -> DataFrame:
    """Early-activity shares, decay slope, Gini of send offsets, shortest span holding 80%."""
    first = seq.groupBy("sender").agg(F.min("us").alias("t0"), F.max("us").alias("tn"), F.first("n").alias("n"))
    x = seq.join(first.drop("n"), "sender").withColumn("off", (F.col("us") - F.col("t0")).cast("double"))
    span = F.col("tn") - F.col("t0")
    nb = F.least(F.lit(bins), F.col("n"))
    width = span / nb
    b = F.least(F.greatest(F.ceil(F.col("off") / width) - 1, F.lit(0)), nb - 1)
    counts = x.filter((F.col("n") > 5) & (span > HOUR_US)).groupBy("sender", b.alias("bin")).agg(F.count(F.lit(1)).alias("c"))
    grid = first.filter((F.col("n") > 5) & (span > HOUR_US)).select(
        "sender", F.explode(F.sequence(F.lit(0), nb - 1)).alias("bin")
    )
    decay = (
        grid.join(counts, ["sender", "bin"], "left")
        .groupBy("sender")
        .agg(F.regr_slope(F.log(F.coalesce(F.col("c"), F.lit(0)) + 1.0), F.col("bin").cast("double")).alias("decay"))
    )
    k = F.greatest(F.lit(1), F.floor(F.col("n") * share)).cast("long")
    later = seq.select("sender", F.col("pos").alias("_kpos"), F.col("us").alias("_kus"))
    spans = (
        x.withColumn("_kpos", F.col("pos") + k - 1)
        .join(later, ["sender", "_kpos"])
        .groupBy("sender")
        .agg(F.min(F.col("_kus") - F.col("us")).alias("_short"))
    )
    agg = x.groupBy("sender").agg(
        F.first("n").alias("n"),
        F.first("t0").alias("t0"),
        F.first("tn").alias("tn"),
        F.avg((F.col("off") <= HOUR_US).cast("double")).alias("first_hour_share"),
        F.avg((F.col("off") <= DAY_US).cast("double")).alias("first_day_share"),
        F.sum(F.col("off")).alias("_sx"),
        F.sum((2 * (F.col("pos") + 1) - F.col("n") - 1) * F.col("off")).alias("_gx"),
    )
    out = agg.join(decay, "sender", "left").join(spans, "sender", "left")
    total = F.col("tn") - F.col("t0")
    one = F.col("n") == 1
    return out.select(
        "sender",
        F.when(one, 1.0).otherwise(F.col("first_hour_share")).alias("first_hour_share"),
        F.when(one, 1.0).otherwise(F.col("first_day_share")).alias("first_day_share"),
        F.coalesce(F.col("decay"), F.lit(0.0)).alias("decay_slope"),
        F.when(one, 1.0).when(F.col("_sx") > 0, F.col("_gx") / (F.col("n") * F.col("_sx"))).otherwise(0.0).alias("time_gini"),
        F.when(one | (total == 0), 1.0).otherwise(F.col("_short") / total).alias("span80_ratio"),
    )


def _count_steps(seq: DataFrame, windows) -> DataFrame:
    """Trailing message counts as steps: ``(sender, k, value, minutes)``.

    A message raises the count of the last ``k`` minutes when it arrives and lowers it ``k``
    minutes later; between such minutes the count stands still. So the steps grow with the messages, however
    long a sender is active.
    """
    minute = F.floor(F.col("us") / MINUTE_US)
    bounds = seq.groupBy("sender").agg(F.min(minute).alias("m0"), (F.max(minute) + 1).alias("end"))
    counts = seq.groupBy("sender", minute.alias("minute")).agg(F.count(F.lit(1)).alias("c"))
    changes = (
        counts.join(bounds, "sender")
        .withColumn("k", F.explode(F.array(*[F.lit(k) for k in windows])))
        .withColumn("change", F.explode(F.array(
            F.struct(F.col("minute").alias("at"), F.col("c").alias("by")),
            F.struct(F.least(F.col("minute") + F.col("k"), "end").alias("at"), (-F.col("c")).alias("by")),
        )))
        .groupBy("sender", "k", F.col("change.at").alias("at"))
        .agg(F.sum("change.by").alias("by"))
    )
    steps = running_totals(changes, ["sender", "k"], ["at"], sums={"value": F.col("by")}, lags={"since": F.col("at")})
    return steps.filter("since is not null").select("sender", "k", "value", (F.col("at") - F.col("since")).alias("minutes"))


def sender_frequency_profile(seq: DataFrame, windows=(1, 5, 15, 30, 60)) -> DataFrame:
    """Statistics of trailing message counts over every minute between a sender's first and last message.

    Minutes without messages count too, and all messages do. Single-message senders get the defaults.
    """
    bounds = seq.groupBy("sender").agg(F.count(F.lit(1)).alias("n"))
    steps = _count_steps(seq.join(bounds.filter("n > 1").select("sender"), "sender", "left_semi"), windows)
    value, minutes = F.col("value"), F.col("minutes")
    five = F.when(F.col("k") == 5, value)
    spent = F.when(F.col("k") == 5, minutes).otherwise(0)
    aggs = [F.max(F.when(F.col("k") == k, value)).alias(f"max_{k}") for k in windows]
    aggs += [F.percentile(five, p, spent).alias(name) for name, p in (("p90_5", 0.9), ("p95_5", 0.95), ("p99_5", 0.99), ("median_5", 0.5))]
    aggs += [
        F.sum(spent).alias("duration_min"),
        F.sum(five * spent).alias("_sum5"),
        F.sum(five * five * spent).alias("_squares5"),
        F.sum(F.when(five > 0, spent)).alias("_busy5"),
    ]
    st = steps.groupBy("sender").agg(*aggs).join(bounds.withColumnRenamed("n", "total"), "sender")
    mean = F.col("_sum5") / F.col("duration_min")
    st = st.withColumns({
        "_mean5": mean,
        "var_5": F.col("_squares5") / F.col("duration_min") - mean * mean,
        "nonzero_mean_5": F.col("_sum5") / F.col("_busy5"),
    })
    st = st.select(
        "sender",
        F.col("total").cast("long"),
        F.col("duration_min").cast("long"),
        *[F.col(f"max_{k}").cast("long") for k in windows],
        "p90_5",
        "p95_5",
        "p99_5",
        "median_5",
        "var_5",
        "nonzero_mean_5",
        F.when(F.col("median_5") > 0, F.col("max_5") / F.col("median_5")).otherwise(F.lit(1.0)).alias("spikiness_5"),
        (F.col("max_60") / F.col("total")).alias("concentration_1hr"),
        F.when(F.col("_mean5") > 0, F.col("max_5") / F.col("_mean5")).otherwise(F.lit(1.0)).alias("burst_ratio"),
    )
    single = bounds.filter(F.col("n") == 1).select(
        "sender",
        F.lit(1).cast("long").alias("total"),
        F.lit(0).cast("long").alias("duration_min"),
        *[F.lit(1).cast("long").alias(f"max_{k}") for k in windows],
        *[F.lit(None).cast("double").alias(c) for c in ("p90_5", "p95_5", "p99_5", "median_5", "var_5", "nonzero_mean_5")],
        F.lit(1.0).alias("spikiness_5"),
        F.lit(1.0).alias("concentration_1hr"),
        F.lit(1.0).alias("burst_ratio"),
    )
    return st.unionByName(single)


def sender_profile(m: DataFrame, cal: DataFrame) -> DataFrame:
    """One wide row per sender joining the profile tables (all keyed and partitioned by sender).

    Each table is settled before the join, so nothing is computed again when the profile is read more than once.
    """
    seq = sender_sequence(m).persist()
    parts = [
        sender_summary(m),
        sender_peak_volume(m),
        sender_interarrival(seq),
        sender_rhythm(cal),
        sender_bursts(seq),
        sender_sessions(seq).select(
            "sender", "sessions", F.col("mean_size").alias("session_mean_size"), F.col("max_length_min").alias("session_max_length")
        ),
        sender_velocity(seq),
        sender_irregularity(seq),
        sender_lifecycle(seq),
        sender_frequency_profile(seq).select("sender", *FREQUENCY_COLUMNS),
    ]
    out, *rest = map(cut_lineage, parts)
    for p in rest:
        out = out.join(p, "sender", "left")
    return out
