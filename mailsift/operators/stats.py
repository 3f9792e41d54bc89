"""Feature statistics spam against ham, many features at once.

Per-class moments come from one wide aggregate pass; rank-based statistics
(Mann-Whitney, Kolmogorov-Smirnov, threshold rules) start from counts per
distinct ``(feature, value)`` and use :func:`running_totals`, so no feature
funnels through one task. The driver only sees one small row per feature,
where p-values are computed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.distributions import chi2_sf, kolmogorov_sf, norm_sf, t_two_sided
from mailsift.operators.ordering import running_totals
from mailsift.operators.quantiles import exact_quantiles
from mailsift.operators.splits import long_features

def pearson(a, b):
    """Pearson r over rows where both are present; null (not an error) when either is constant."""
    a, b = F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b
    a, b = a.cast("double"), b.cast("double")
    both = a.isNotNull() & b.isNotNull()
    return F.try_divide(
        F.covar_pop(a, b), F.stddev_pop(F.when(both, a)) * F.stddev_pop(F.when(both, b))
    )


_MOMENTS = "feature string, n1 bigint, n0 bigint, m1 double, m0 double, v1 double, v0 double"


def class_moments(df: DataFrame, features: list[str]) -> list[tuple]:
    """(feature, n1, n0, mean1, mean0, var1, var0) with sample variances, from one aggregate pass."""
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        for c in (1, 0):
            xc = F.when(F.col("label") == c, x)
            aggs += [F.count(xc).alias(f"n{c}_{i}"), F.avg(xc).alias(f"m{c}_{i}"), F.var_samp(xc).alias(f"v{c}_{i}")]
    row = df.agg(*aggs).first()
    return [
        (f, row[f"n1_{i}"], row[f"n0_{i}"], row[f"m1_{i}"], row[f"m0_{i}"], row[f"v1_{i}"], row[f"v0_{i}"])
        for i, f in enumerate(features)
    ]


def _frame(df: DataFrame, rows, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame(rows, schema)


def _stars(p):
    if p is None:
        return ""
    return "***" if p < 0.001 else "**" if p < 0.01 else "*" if p < 0.05 else ""


def t_test(df: DataFrame, features: list[str]) -> DataFrame:
    """Welch t, Welch-Satterthwaite df, two-sided p and stars per feature (label 1 first)."""
    out = []
    for f, n1, n0, m1, m0, v1, v0 in class_moments(df, features):
        t = dof = p = None
        if n1 and n0 and n1 > 1 and n0 > 1 and v1 is not None and v0 is not None and (v1 > 0 or v0 > 0):
            a, b = v1 / n1, v0 / n0
            t = (m1 - m0) / math.sqrt(a + b)
            dof = (a + b) ** 2 / ((a * a) / (n1 - 1) + (b * b) / (n0 - 1))
            p = t_two_sided(t, dof)
        out.append((f, t, dof, p, _stars(p)))
    return _frame(df, out, "feature string, t double, df double, p_value double, stars string")


def _cohens(m1, m0, v1, v0):
    if m1 is None or m0 is None or v1 is None or v0 is None:
        return None
    den = math.sqrt((v1 + v0) / 2.0)
    return (m1 - m0) / den if den > 0 else None


def cohens_d(df: DataFrame, features: list[str]) -> DataFrame:
    out = []
    for f, n1, n0, m1, m0, v1, v0 in class_moments(df, features):
        ratio = v1 / v0 if v1 is not None and v0 else None
        out.append((f, _cohens(m1, m0, v1, v0), ratio))
    return _frame(df, out, "feature string, d double, variance_ratio double")


def chi_square(df: DataFrame, col: str) -> DataFrame:
    """Contingency of ``col`` against label: counts, row percentages, Pearson chi-square (Yates at 1 dof)."""
    cells = df.groupBy(col, "label").agg(F.count(F.lit(1)).alias("count")).collect()
    rows_t, cols_t, n = {}, {}, 0
    for r in cells:
        rows_t[r[0]] = rows_t.get(r[0], 0) + r[2]
        cols_t[r[1]] = cols_t.get(r[1], 0) + r[2]
        n += r[2]
    dof = (len(rows_t) - 1) * (len(cols_t) - 1)
    observed = {(r[0], r[1]): r[2] for r in cells}
    chi2 = 0.0
    for a in rows_t:
        for b in cols_t:
            e = rows_t[a] * cols_t[b] / n
            o = observed.get((a, b), 0)
            diff = abs(o - e) - 0.5 if dof == 1 else abs(o - e)
            if dof == 1:
                diff = max(diff, 0.0)
            chi2 += diff * diff / e if e > 0 else 0.0
    p = chi2_sf(chi2, dof) if dof > 0 else None
    out = [(r[0], r[1], r[2], 100.0 * r[2] / rows_t[r[0]], chi2, dof, p) for r in cells]
    return _frame(
        df, out, f"{col} string, label int, count bigint, row_percent double, chi2 double, dof int, p_value double"
    )


def value_counts(df: DataFrame, features: list[str]) -> DataFrame:
    """Long ``(feature, value, c1, c0)``: spam and ham rows per distinct value of each feature."""
    return long_features(df, features, "label").filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.sum((F.col("label") == 1).cast("long")).alias("c1"), F.sum((F.col("label") == 0).cast("long")).alias("c0")
    )


def rank_sums(df: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: n1, n0, U of label 1 (mid-ranks), tie term sum(t^3 - t) and the KS distance."""
    vc = value_counts(df, features)
    cum = running_totals(
        vc, ["feature"], ["value"], sums={"_b1": F.col("c1"), "_b0": F.col("c0")}
    )
    tot = vc.groupBy("feature").agg(F.sum("c1").alias("n1"), F.sum("c0").alias("n0"))
    x = cum.join(F.broadcast(tot), "feature")
    t = (F.col("c1") + F.col("c0")).cast("double")  # cubes of counts overflow a long
    before = F.col("_b1") + F.col("_b0")
    midrank = before + (t + 1) / 2.0
    f1 = (F.col("_b1") + F.col("c1")) / F.col("n1")
    f0 = (F.col("_b0") + F.col("c0")) / F.col("n0")
    return x.groupBy("feature").agg(
        F.first("n1").alias("n1"),
        F.first("n0").alias("n0"),
        F.sum(F.col("c1") * midrank).alias("r1"),
        F.sum(t * t * t - t).alias("ties"),
        F.max(F.abs(f1 - f0)).alias("ks"),
    ).withColumn("u", F.col("r1") - F.col("n1").cast("double") * (F.col("n1") + 1) / 2.0)


def mann_whitney(df: DataFrame, features: list[str]) -> DataFrame:
    """Two-sided Mann-Whitney U of label 1 with tie-corrected normal approximation and continuity."""
    out = []
    for r in rank_sums(df, features).collect():
        n1, n0, u, ties = r["n1"], r["n0"], r["u"], r["ties"]
        n = n1 + n0
        p = None
        if n1 and n0:
            mu = n1 * n0 / 2.0
            var = n1 * n0 / 12.0 * ((n + 1) - ties / (n * (n - 1)))
            if var > 0:
                z = (abs(u - mu) - 0.5) / math.sqrt(var)
                p = min(1.0, 2.0 * norm_sf(max(z, 0.0)) if z > 0 else 1.0)
            else:
                p = 1.0
        out.append((r["feature"], float(u), p))
    return _frame(df, out, "feature string, u double, p_value double")


def ks_two_sample(df: DataFrame, features: list[str]) -> DataFrame:
    return rank_sums(df, features).select("feature", F.col("ks").cast("double").alias("ks"))


def distribution_overlap(df: DataFrame, features: list[str], bins: int = 30) -> DataFrame:
    """Histogram overlap and Jensen-Shannon distance (natural log) between the two classes."""
    vc = value_counts(df, features)
    rng = vc.groupBy("feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    x = vc.join(F.broadcast(rng), "feature")
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("_lo")) / width), F.lit(bins - 1))
    )
    h = x.groupBy("feature", b.alias("bin")).agg(F.sum("c1").alias("h1"), F.sum("c0").alias("h0"))
    w = Window.partitionBy("feature")
    p = F.col("h1") / F.sum("h1").over(w)
    q = F.col("h0") / F.sum("h0").over(w)
    h = h.select("feature", "bin", p.alias("p"), q.alias("q"))
    mm = (F.col("p") + F.col("q")) / 2

    def kl(a: str):
        return F.when(F.col(a) > 0, F.col(a) * F.log(F.col(a) / mm)).otherwise(F.lit(0.0))

    agg = h.groupBy("feature").agg(
        F.sum(F.least("p", "q")).alias("overlap"),
        F.sum(0.5 * kl("p") + 0.5 * kl("q")).alias("_js"),
        F.count(F.lit(1)).alias("_bins"),
    )
    return agg.select(
        "feature",
        F.col("overlap").cast("double"),
        F.sqrt(F.greatest(F.col("_js"), F.lit(0.0))).alias("js_distance"),
    )


def rank_features_auc(df: DataFrame, features: list[str], top: int = 25) -> DataFrame:
    """Single-feature AUC; the score combines its distance from 0.5, either way, with |Cohen's d|. Top ``top`` by score."""
    rs = {r["feature"]: r for r in rank_sums(df, features).collect()}
    ds = {f: _cohens(m1, m0, v1, v0) for f, n1, n0, m1, m0, v1, v0 in class_moments(df, features)}
    rows = []
    for f in features:
        r = rs.get(f)
        if r is None or not r["n1"] or not r["n0"]:
            auc = 0.5
        else:
            auc = r["u"] / (r["n1"] * r["n0"])
        folded = max(auc, 1 - auc)
        d = ds.get(f)
        rows.append((f, auc, folded, 2 * (folded - 0.5) + (abs(d) if d is not None else 0.0)))
    rows.sort(key=lambda t: (-t[3], t[0]))
    out = [(f, auc, score, i + 1) for i, (f, auc, folded, score) in enumerate(rows[:top])]
    return _frame(df, out, "feature string, auc double, score double, rank int")


def information_value(df: DataFrame, features: list[str], bins: int = 10) -> DataFrame:
    """Weight of evidence and information value over quantile bins (duplicate edges dropped)."""
    qs = [i / bins for i in range(1, bins)]
    long = long_features(df, features, "label")
    found = {r["feature"]: r for r in exact_quantiles(long, ["feature"], "value", qs).collect()}  # one row for each feature
    bin_expr = None
    for f in features:
        edges = sorted(set(found[f]["quantiles"])) if f in found else []
        if f not in found or found[f]["distinct_values"] <= 5:
            b = F.col("value")
        else:
            b = F.lit(0.0)
            for j, edge in enumerate(edges):
                b = F.when(F.col("value") > edge, F.lit(float(j + 1))).otherwise(b)
        bin_expr = F.when(F.col("feature") == f, b) if bin_expr is None else bin_expr.when(F.col("feature") == f, b)
    counts = long.groupBy("feature", bin_expr.alias("bin")).agg(
        F.sum((F.col("label") == 0).cast("long")).alias("good"), F.sum((F.col("label") == 1).cast("long")).alias("bad")
    )
    w = Window.partitionBy("feature")
    g = F.greatest(F.col("good") / F.sum("good").over(w), F.lit(0.0001))
    b = F.greatest(F.col("bad") / F.sum("bad").over(w), F.lit(0.0001))
    woe = F.log(g / b)
    per = counts.select("feature", "bin", ((g - b) * woe).alias("_iv"))
    iv = per.groupBy("feature").agg(F.sum("_iv").alias("iv"), F.count(F.lit(1)).alias("bins"))
    band = (
        F.when(F.col("iv") < 0.02, "useless")
        .when(F.col("iv") < 0.1, "weak")
        .when(F.col("iv") < 0.3, "medium")
        .when(F.col("iv") < 0.5, "strong")
        .otherwise("suspicious")
    )
    return iv.select("feature", "iv", F.col("bins").cast("int"), band.alias("strength"))


def correlation_pairs(df: DataFrame, features: list[str], threshold: float = 0.7) -> DataFrame:
    """Pearson r of every feature pair (a < b by name) in one pass; null when either is constant."""
    names = sorted(features)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    row = df.agg(*[pearson(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)]).first()
    out = []
    for i, (a, b) in enumerate(pairs):
        r = row[f"c{i}"]
        r = None if r is None or (isinstance(r, float) and math.isnan(r)) else float(r)
        out.append((a, b, r, r is not None and abs(r) > threshold))
    return _frame(df, out, "feature_a string, feature_b string, r double, high boolean")


def label_correlation(df: DataFrame, features: list[str]) -> DataFrame:
    """Point-biserial r of each feature with the label, ranked by |r| (nulls last)."""
    row = df.agg(*[pearson(f, "label").alias(f"c{i}") for i, f in enumerate(features)]).first()
    vals = []
    for i, f in enumerate(features):
        r = row[f"c{i}"]
        vals.append((f, None if r is None or math.isnan(r) else float(r)))
    vals.sort(key=lambda t: (t[1] is None, -abs(t[1]) if t[1] is not None else 0.0, t[0]))
    return _frame(df, [(f, r, i + 1) for i, (f, r) in enumerate(vals)], "feature string, r double, rank int")


# Feature groups of the message text features used when keeping the best feature per group.
TEXT_FEATURE_GROUPS = {
    "url": ["urls", "has_url", "urls_log"],
    "length": ["subject_length", "body_length", "text_length", "word_count", "avg_word_length"],
    "characters": ["upper_count", "digit_count", "upper_ratio", "digit_ratio"],
    "punctuation": ["exclaim_count", "question_count", "dollar_count", "percent_count", "star_count", "special_total"],
}


def select_discriminative(df: DataFrame, features: list[str], groups: dict | None = None, min_rows: int = 10) -> DataFrame:
    """Weighted separation score per feature; the best feature of each group is kept.

    score = 30 KS + 25 min(|d|, 3) + 20 (1 - overlap) + 15 JS + 10 min(-log10 p_KS, 10),
    the last term only when the KS p-value is in (0, 1). Features with fewer
    than ``min_rows`` rows in a class are left out.
    """
    groups = groups or TEXT_FEATURE_GROUPS
    group_of = {f: g for g, fs in groups.items() for f in fs}
    rs = {r["feature"]: r for r in rank_sums(df, features).collect()}
    ov = {r["feature"]: r for r in distribution_overlap(df, features).collect()}
    mom = {f: (n1, n0, _cohens(m1, m0, v1, v0)) for f, n1, n0, m1, m0, v1, v0 in class_moments(df, features)}
    rows = []
    for f in features:
        n1, n0, d = mom[f]
        if not n1 or not n0 or n1 < min_rows or n0 < min_rows or f not in rs:
            continue
        ks = float(rs[f]["ks"] or 0.0)
        en = math.sqrt(n1 * n0 / (n1 + n0))
        p = kolmogorov_sf((en + 0.12 + 0.11 / en) * ks)
        o = ov.get(f)
        overlap = float(o["overlap"]) if o and o["overlap"] is not None else 1.0
        js = float(o["js_distance"]) if o and o["js_distance"] is not None else 0.0
        score = 30 * ks + 25 * min(abs(d) if d is not None else 0.0, 3.0) + 20 * (1 - overlap) + 15 * js
        if 0 < p < 1:
            score += 10 * min(-math.log10(p), 10.0)
        rows.append((f, group_of.get(f, f), ks, d, overlap, js, p, score))
    best = {}
    for r in sorted(rows, key=lambda t: (-t[7], t[0])):
        best.setdefault(r[1], r[0])
    out = [r + (best[r[1]] == r[0],) for r in rows]
    return _frame(
        df,
        out,
        "feature string, feature_group string, ks double, d double, overlap double, js_distance double, "
        "ks_p_value double, score double, best boolean",
    )


def mine_threshold_rules(df: DataFrame, features: list[str], precision: float = 0.9) -> DataFrame:
    """Lowest threshold t whose rule 'value >= t' reaches the precision, with recall and coverage."""
    vc = value_counts(df, features).withColumn("_neg", -F.col("value"))
    cum = running_totals(vc, ["feature"], ["_neg"], sums={"_s": F.col("c1"), "_n": F.col("c1") + F.col("c0")}, inclusive=True)
    n_all = df.count()
    spam_all = df.filter(F.col("label") == 1).count()
    ok = cum.filter(F.col("_s") >= precision * F.col("_n"))
    best = ok.groupBy("feature").agg(F.min_by(F.struct("value", "_s", "_n", "c1", "c0"), "value").alias("b"))
    return best.select(
        "feature",
        F.col("b.value").alias("threshold"),
        (F.col("b._s") / F.col("b._n")).alias("precision"),
        (F.col("b._s") / F.lit(max(spam_all, 1))).alias("recall"),
        ((F.col("b._n") - F.col("b.c1") - F.col("b.c0")) / F.lit(max(n_all, 1))).alias("coverage"),
    )


def complementary_pairs(df: DataFrame, features: list[str], limit: float = 0.5) -> DataFrame:
    """Among spam rows, feature pairs whose above-median flags correlate weakly (|r| < limit)."""
    spam = df.filter(F.col("label") == 1)
    medians = exact_quantiles(long_features(spam, features, []), ["feature"], "value", [0.5])
    med = {r["feature"]: r["quantiles"][0] for r in medians.collect()}  # one row for each feature
    flags = spam.select(*[(F.col(f) > F.lit(med.get(f, 0.0))).cast("double").alias(f) for f in features])
    names = sorted(features)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    row = flags.agg(*[pearson(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)]).first()
    out = []
    for i, (a, b) in enumerate(pairs):
        r = row[f"c{i}"]
        if r is None or math.isnan(r):
            continue
        if abs(r) < limit:
            out.append((a, b, float(r)))
    return _frame(df, out, "feature_a string, feature_b string, r double")


def shortcut_audit(meta: DataFrame) -> DataFrame:
    """Warnings when trivial length rules or class length ratios make the corpus too easy."""
    L = F.col("text_length").cast("double")
    W = F.col("word_count")
    lab = F.col("label")
    middle = exact_quantiles(meta.select(F.lit(1).alias("all"), "text_length"), ["all"], "text_length", [0.5]).first()
    med = middle["quantiles"][0] if middle else None
    row = meta.agg(
        F.avg(F.when(lab == 1, L)).alias("m1"),
        F.avg(F.when(lab == 0, L)).alias("m0"),
        F.avg(((L < 1500).cast("int") == lab).cast("double")).alias("rule_length"),
        F.avg(((W < 200).cast("int") == lab).cast("double")).alias("rule_words"),
        F.avg((((L < 1500) | (W < 200)).cast("int") == lab).cast("double")).alias("rule_either"),
        pearson(L, lab).alias("corr"),
        F.avg(F.when(lab == 1, (L < med).cast("double"))).alias("below1"),
        F.avg(F.when(lab == 0, (L > med).cast("double"))).alias("above0"),
        F.avg(F.when(lab == 1, (L > med).cast("double"))).alias("above1"),
        F.avg(F.when(lab == 0, (L < med).cast("double"))).alias("below0"),
    ).first()
    ratio = row["m1"] / row["m0"] if row["m0"] else None
    corr = None if row["corr"] is None or math.isnan(row["corr"]) else abs(row["corr"])
    spam_higher = (row["m1"] or 0) >= (row["m0"] or 0)
    cross = min(row["below1"] or 0.0, row["above0"] or 0.0) if spam_higher else min(row["above1"] or 0.0, row["below0"] or 0.0)
    checks = [
        ("length_ratio", ratio, ratio is not None and not (0.4 <= ratio <= 2.5)),
        ("rule_length", row["rule_length"], (row["rule_length"] or 0) > 0.9),
        ("rule_words", row["rule_words"], (row["rule_words"] or 0) > 0.9),
        ("rule_either", row["rule_either"], (row["rule_either"] or 0) > 0.9),
        ("length_corr", corr, corr is not None and corr > 0.6),
        ("cross_median", cross, cross < 0.1),
    ]
    return _frame(meta, checks, "check string, value double, warn boolean")
