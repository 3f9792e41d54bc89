"""Named jobs over a folder of input tables.

Each job takes a session and the folder holding the Parquet tables
(``mail_raw``, ``sms_corpus``, ``model_scores`` and the language resources)
and returns a DataFrame. Jobs build the cleaned message table M from
``mail_raw`` and compose the operators; nothing here holds data itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import calendar, history, splits, text
from mailsift.session import work_dir
from mailsift.sources import mail
from mailsift.sources.tables import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned message table M of the folder (staged once per application)."""
    return mail.load_messages(spark, root)


def calendar_table(spark: SparkSession, root: str) -> DataFrame:
    """M with calendar fields, offset hours and time-zone region."""
    return calendar.calendar_features(messages(spark, root))


def chrono(spark: SparkSession, root: str) -> DataFrame:
    """Chronological 80/20 train/test assignment of M."""
    return splits.chronological_split(messages(spark, root))


# --- cleaning -----------------------------------------------------------------


def parse_date_headers(spark: SparkSession, root: str) -> DataFrame:
    """Local wall time and written zone offset of every record whose date header parses."""
    return mail.parse_dates(read_table(spark, root, "mail_raw"))


def ingest_mail_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Clean mail_raw, write M and the quarantine, and return M read back from storage."""
    cleaned = mail.clean_mail(read_table(spark, root, "mail_raw"))
    messages_path, _ = mail.write_messages(cleaned, work_dir(spark, "ingest"))
    return spark.read.parquet(messages_path).select(*mail.MESSAGE_COLUMNS)


def cleaning_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """Per archive: records in, dropped per reason, retained, zone present or missing, empty texts."""
    return mail.cleaning_funnel(read_table(spark, root, "mail_raw"))


def dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """First message of each (sender, receiver, local date) group, with the group size."""
    m = messages(spark, root)
    return (
        m.groupBy("sender", "receiver", "date")
        .agg(
            F.min_by("email_id", "email_id").alias("email_id"),
            F.min_by("label", "email_id").alias("label"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select("email_id", "sender", "receiver", "date", "label", "copies")
    )


def check_chronology(spark: SparkSession, root: str) -> DataFrame:
    """Whether message time ever decreases in record order, and the first record where it does."""
    from mailsift.operators.ordering import running_totals

    m = messages(spark, root).select("email_id", "utc_date")
    lagged = running_totals(m, [], ["email_id"], lags={"_prev": F.col("utc_date")})
    inv = F.col("utc_date") < F.col("_prev")
    return lagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(inv).alias("inversions"),
        F.min(F.when(inv, F.col("email_id"))).alias("first_inversion_id"),
    ).select(
        F.col("rows").cast("long"),
        F.col("inversions").cast("long"),
        (F.col("inversions") == 0).alias("is_sorted"),
        F.col("first_inversion_id").cast("long"),
    )


def export_cleaned_csv(spark: SparkSession, root: str) -> DataFrame:
    """M written as headed CSV with formatted timestamps, read back."""
    from mailsift.sources.csv_io import read_feature_csv, write_feature_csv

    m = messages(spark, root)
    cols = ["email_id", "sender", "receiver", "date", "utc_date", "full_text", "label"]
    path = f"{work_dir(spark, 'export')}/messages_csv"
    write_feature_csv(m, path, cols)
    return read_feature_csv(spark, path, cols)


# --- calendar and text --------------------------------------------------------


def zone_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Per message calendar fields from local time, offset hours, region and region flags."""
    return calendar_table(spark, root).select(*calendar.CALENDAR_COLUMNS)


def filter_valid_time(spark: SparkSession, root: str) -> DataFrame:
    """Messages with plausible years and zone offsets."""
    return calendar.filter_valid_time(calendar_table(spark, root)).select(
        "email_id", "year", "offset_hours", "timezone_region"
    )


def text_meta_features(spark: SparkSession, root: str) -> DataFrame:
    """Per message sender domain, URL counts and raw-text length and character counts."""
    return text.text_meta_features(messages(spark, root))


def text_style_features(spark: SparkSession, root: str) -> DataFrame:
    """Per message and field capital, digit and punctuation ratios, word counts and token length."""
    return text.text_style_features(messages(spark, root))


def spam_pattern_signals(spark: SparkSession, root: str) -> DataFrame:
    """Per message regex signals of spam style, including an exact immediate-repeat flag."""
    return text.spam_pattern_signals(messages(spark, root))


def keyword_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per message number of distinct spam terms in the lower-cased text, and a flag."""
    return text.keyword_hits(messages(spark, root), read_table(spark, root, "spam_terms"))


def tag_text(spark: SparkSession, root: str) -> DataFrame:
    """Each text prefixed with marker tokens for capitals, URLs, spam words, money and excitement."""
    return text.tag_text(messages(spark, root), read_table(spark, root, "spam_terms"))


def strip_markup(spark: SparkSession, root: str) -> DataFrame:
    """Per message plain text without entities, tags, URLs or repeated white space."""
    return text.strip_markup(messages(spark, root))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Per message lower-case word tokens without stop words or short tokens."""
    return text.clean_text(messages(spark, root), read_table(spark, root, "stop_words"))


def lemmatize_and_stem(spark: SparkSession, root: str) -> DataFrame:
    """Per message clean tokens mapped to lemmas, then stemmed by the suffix rules."""
    return text.lemmatize_and_stem(
        messages(spark, root),
        read_table(spark, root, "stop_words"),
        read_table(spark, root, "lemmas"),
        read_table(spark, root, "suffix_rules"),
    )


def sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per message lexicon compound sentiment of subject and body."""
    return text.sentiment_scores(messages(spark, root), read_table(spark, root, "lexicon"))


def tfidf_features(spark: SparkSession, root: str) -> DataFrame:
    """Long TF-IDF weights of word 1- and 2-grams over a capped vocabulary."""
    return text.tfidf_features(messages(spark, root))


def prepare_sequence_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Training table for a sequence model: joined text cut to 1,000 characters and a three-way split."""
    m = messages(spark, root)
    return text.prepare_sequence_inputs(m, splits.three_way_split(m))


def top_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The commonest non-stop words per label and field."""
    return text.top_tokens(messages(spark, root), read_table(spark, root, "stop_words"))


def top_domains(spark: SparkSession, root: str) -> DataFrame:
    """The commonest sender and URL domains per label."""
    return text.top_domains(messages(spark, root))


# --- point-in-time history ----------------------------------------------------


def pit_global_prior(spark: SparkSession, root: str) -> DataFrame:
    """Per message the spam share of all earlier messages."""
    return history.pit_global_prior(messages(spark, root))


def pit_sender_history(spark: SparkSession, root: str) -> DataFrame:
    """Per message the sender's earlier count, spam count, spam rate and first-message flag."""
    return history.pit_sender_history(messages(spark, root))


def pit_sender_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per message seconds since the sender's previous message, spread of earlier gaps, days since the first."""
    return history.pit_sender_gaps(messages(spark, root))


def pit_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per message earlier spam share of its hour, weekday, region and region-hour."""
    return history.pit_risk_scores(calendar_table(spark, root))


def pit_domain_reputation(spark: SparkSession, root: str) -> DataFrame:
    """Per message the sender domain's earlier count and spam rate, with suspicious and rare flags."""
    return history.pit_domain_reputation(messages(spark, root))


def asof_sender_history(spark: SparkSession, root: str) -> DataFrame:
    """Per message the sender's training-set history strictly before its time."""
    m = messages(spark, root)
    return history.asof_sender_history(m, splits.chronological_split(m))


def asof_domain_history(spark: SparkSession, root: str) -> DataFrame:
    """Per message the sender domain's training-set history strictly before its time."""
    m = messages(spark, root)
    return history.asof_domain_history(m, splits.chronological_split(m))


def target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Per message training spam rates of its domain and region, with flags and key frequency."""
    cal = calendar_table(spark, root)
    from mailsift.functions.addresses import sender_domain

    cal = cal.withColumn("sender_domain", sender_domain(F.col("sender")))
    return history.target_encode(
        cal, splits.chronological_split(cal), {"domain": "sender_domain", "region": "timezone_region"}
    )


# --- splits and encoders ------------------------------------------------------


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """The earliest 80% of messages by time as train, the rest as test."""
    return chrono(spark, root)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Class-preserving seeded 80/20 split."""
    return splits.stratified_split(messages(spark, root))


def balanced_sample(spark: SparkSession, root: str) -> DataFrame:
    """At most n messages per label, chosen by a seeded hash."""
    return splits.balanced_sample(messages(spark, root), n=1000)


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Text meta features standardised with training statistics, in long form."""
    m = messages(spark, root)
    meta = text.text_meta_features(m)
    return splits.scale_features(meta, splits.chronological_split(m), text.TEXT_META_NUMERIC)


def encode_category(spark: SparkSession, root: str) -> DataFrame:
    """Alphabetical codes and one-hot vectors of the time-zone region."""
    return splits.encode_category(calendar_table(spark, root), "timezone_region")


# --- sender profiles ----------------------------------------------------------


def _seq(spark: SparkSession, root: str) -> DataFrame:
    from mailsift.operators.profiles import sender_sequence

    return sender_sequence(messages(spark, root))


def sender_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per sender: volume, spam share, first and last seen, lifespan, rate and class."""
    from mailsift.operators import profiles

    return profiles.sender_summary(messages(spark, root))


def sender_peak_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per sender the most messages in one hour and one day, and active days."""
    from mailsift.operators import profiles

    return profiles.sender_peak_volume(messages(spark, root))


def sender_frequency_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per sender statistics of trailing counts over a zero-filled minute grid."""
    from mailsift.operators import profiles

    return profiles.sender_frequency_profile(_seq(spark, root))


def sender_interarrival(spark: SparkSession, root: str) -> DataFrame:
    """Per sender statistics of gaps between consecutive messages, and a burst flag."""
    from mailsift.operators import profiles

    return profiles.sender_interarrival(_seq(spark, root))


def sender_rhythm(spark: SparkSession, root: str) -> DataFrame:
    """Per sender hour and weekday entropy, consistency and day-part shares."""
    from mailsift.operators import profiles

    return profiles.sender_rhythm(calendar_table(spark, root))


def sender_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Per sender bursts and campaigns of closely spaced messages, with behaviour flags."""
    from mailsift.operators import profiles

    return profiles.sender_bursts(_seq(spark, root))


def sender_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Per sender messages in the trailing 30 minutes and statistics of that velocity."""
    from mailsift.operators import profiles

    return profiles.sender_velocity(_seq(spark, root))


def sender_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per sender sessions split at gaps over 60 minutes: counts, sizes, lengths and gaps."""
    from mailsift.operators import profiles

    return profiles.sender_sessions(_seq(spark, root))


def sender_irregularity(spark: SparkSession, root: str) -> DataFrame:
    """Per sender jitter, deviation, rhythm breaks and burstiness of gaps."""
    from mailsift.operators import profiles

    return profiles.sender_irregularity(_seq(spark, root))


def sender_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per sender early-activity shares, decay, Gini of send times and the 80% span."""
    from mailsift.operators import profiles

    return profiles.sender_lifecycle(_seq(spark, root))


def sender_split(spark: SparkSession, root: str) -> DataFrame:
    """Senders split 70/30 within each sender class; every message follows its sender."""
    from mailsift.operators import profiles

    m = messages(spark, root)
    return splits.sender_split(m, profiles.sender_summary(m))


def sender_profile_job(spark: SparkSession, root: str, top: int = 12) -> DataFrame:
    """Whole profiling job: wide sender profile, feature scoring, selected columns joined to messages.

    The profile tables are joined on ``sender`` into one row per sender, each
    numeric profile column is scored spammer against non-spammer by the
    weighted separation score, the ``top`` best are kept, and those columns
    are joined back to every message and written as Parquet; the written
    table is returned.
    """
    from mailsift.operators import profiles, stats

    m = messages(spark, root)
    profile = profiles.sender_profile(m, calendar.calendar_features(m))
    base = work_dir(spark, "sender-profile")
    profile.write.parquet(f"{base}/profile")
    profile = spark.read.parquet(f"{base}/profile")
    skip = {"sender", "is_spammer", "spam_count", "spam_rate"}
    numeric = [
        f.name
        for f in profile.schema.fields
        if f.name not in skip and f.dataType.typeName() in ("integer", "long", "double", "float", "short", "boolean")
    ]
    # The scoring operators key rows by email_id; here each row is one sender.
    scored_input = profile.select(
        F.col("sender").alias("email_id"),
        *[F.col(c).cast("double").alias(c) for c in numeric],
        F.col("is_spammer").cast("int").alias("label"),
    )
    scores = stats.select_discriminative(scored_input, numeric, groups={c: [c] for c in numeric})
    chosen = [r["feature"] for r in scores.orderBy(F.col("score").desc(), "feature").limit(top).collect()]
    out = m.select("email_id", "sender").join(profile.select("sender", *chosen), "sender", "left")
    out.write.parquet(f"{base}/selected")
    return spark.read.parquet(f"{base}/selected")


# --- graph ----------------------------------------------------------------------


def _edges(spark: SparkSession, root: str) -> DataFrame:
    from mailsift.operators import graph

    return graph.build_edges(messages(spark, root))


def build_edges(spark: SparkSession, root: str) -> DataFrame:
    """Directed sender-to-receiver edges with message, spam and ham counts."""
    return _edges(spark, root)


def graph_summary(spark: SparkSession, root: str) -> DataFrame:
    """Node and edge counts, density, and spammer and legitimate sender counts."""
    from mailsift.operators import graph, profiles

    m = messages(spark, root)
    return graph.graph_summary(graph.build_edges(m), profiles.sender_summary(m))


def sender_graph_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per node degrees, reciprocity and outgoing weight profile."""
    from mailsift.operators import graph

    return graph.sender_graph_metrics(_edges(spark, root))


def triangles_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Per node undirected triangles and local clustering."""
    from mailsift.operators import graph

    return graph.triangles_clustering(_edges(spark, root))


def pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank of every address."""
    from mailsift.operators import graph

    return graph.pagerank(_edges(spark, root))


def eigenvector_centrality(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted eigenvector centrality over incoming edges."""
    from mailsift.operators import graph

    return graph.eigenvector_centrality(_edges(spark, root))


def hits_hubs(spark: SparkSession, root: str) -> DataFrame:
    """Weighted HITS hub score of every address."""
    from mailsift.operators import graph

    return graph.hits_hubs(_edges(spark, root))


def closeness_harmonic(spark: SparkSession, root: str) -> DataFrame:
    """Per node closeness and harmonic centrality over incoming hop distances."""
    from mailsift.operators import graph

    return graph.closeness_harmonic(_edges(spark, root))


def core_number(spark: SparkSession, root: str) -> DataFrame:
    """k-core number of each address."""
    from mailsift.operators import graph

    return graph.core_number(_edges(spark, root))


def strong_components(spark: SparkSession, root: str) -> DataFrame:
    """Strongly connected component of each address, its size and largest flag."""
    from mailsift.operators import graph

    return graph.strong_components(_edges(spark, root))


def eccentricity(spark: SparkSession, root: str) -> DataFrame:
    """Greatest outgoing hop distance of each node in the largest strong component."""
    from mailsift.operators import graph

    e = _edges(spark, root).cache()
    return graph.eccentricity(e, graph.strong_components(e))


def neighbor_features(spark: SparkSession, root: str) -> DataFrame:
    """Per node mean successor out-degree and mean neighbour clustering and PageRank."""
    from mailsift.operators import graph

    e = _edges(spark, root).cache()
    return graph.neighbor_features(
        e, graph.sender_graph_metrics(e), graph.triangles_clustering(e), graph.pagerank(e)
    )


def ego_network(spark: SparkSession, root: str) -> DataFrame:
    """Induced subgraph sizes around the top senders by out-degree."""
    from mailsift.operators import graph

    e = _edges(spark, root).cache()
    return graph.ego_network(e, graph.sender_graph_metrics(e))


def class_mixing(spark: SparkSession, root: str) -> DataFrame:
    """Edge counts and shares between spammer and non-spammer addresses."""
    from mailsift.operators import graph, profiles

    m = messages(spark, root)
    return graph.class_mixing(graph.build_edges(m), profiles.sender_summary(m))


def train_graph_features(spark: SparkSession, root: str) -> DataFrame:
    """Sender graph features from the training-set graph, attached to every message."""
    from mailsift.operators import graph

    m = messages(spark, root)
    return graph.train_graph_features(m, splits.chronological_split(m))


def pit_graph_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Per message the sender's degrees, reciprocity and mean weight in the graph of earlier messages."""
    from mailsift.operators import graph

    return graph.pit_graph_degrees(messages(spark, root))


def pit_graph_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Per message the sender's triangles and clustering in the graph of earlier messages."""
    from mailsift.operators import graph

    return graph.pit_graph_clustering(messages(spark, root))


def pit_graph_centrality(spark: SparkSession, root: str) -> DataFrame:
    """Per message the sender's centralities in snapshots of earlier messages."""
    from mailsift.operators import snapshots

    return snapshots.pit_graph_centrality(messages(spark, root))


# --- reports and statistics -----------------------------------------------------------


def _meta_labeled(spark: SparkSession, root: str) -> DataFrame:
    m = messages(spark, root)
    return text.text_meta_features(m).join(m.select("email_id", "label"), "email_id")


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric feature null, distinct and non-zero counts and summary statistics."""
    from mailsift.operators import reports

    return reports.profile_columns(text.text_meta_features(messages(spark, root)), text.TEXT_META_NUMERIC)


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and percentage of messages per label."""
    from mailsift.operators import reports

    return reports.label_distribution(messages(spark, root))


def label_rate_by(spark: SparkSession, root: str) -> DataFrame:
    """Total, spam, ham and spam rate by time and zone dimensions."""
    from mailsift.operators import reports

    return reports.label_rate_by(calendar_table(spark, root))


def label_rate_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Volume and spam rate of region by local hour, zeros included."""
    from mailsift.operators import reports

    return reports.label_rate_pivot(calendar_table(spark, root))


def rank_segments(spark: SparkSession, root: str) -> DataFrame:
    """Riskiest supported region-hour cells and busiest hours per region."""
    from mailsift.operators import reports

    return reports.rank_segments(reports.label_rate_pivot(calendar_table(spark, root)))


def temporal_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Message shares per year band and month, and of the busiest days."""
    from mailsift.operators import reports

    return reports.temporal_concentration(calendar_table(spark, root))


def sender_volume_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sender class sender counts and volume statistics."""
    from mailsift.operators import profiles, reports

    return reports.sender_volume_report(profiles.sender_summary(messages(spark, root)))


def gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sender class gap statistics and shares below fixed thresholds."""
    from mailsift.operators import profiles, reports

    m = messages(spark, root)
    return reports.gap_report(profiles.sender_sequence(m), profiles.sender_summary(m))


def behavior_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Size and spam share of burst, campaign, hit-and-run and automation-like senders."""
    from mailsift.operators import profiles, reports

    m = messages(spark, root)
    return reports.behavior_cohorts(profiles.sender_profile(m, calendar.calendar_features(m)))


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Count and share per class in equal-width bins of a feature."""
    from mailsift.operators import reports

    return reports.histogram(_meta_labeled(spark, root), "text_length")


def ecdf(spark: SparkSession, root: str) -> DataFrame:
    """Empirical cumulative share of a feature per class."""
    from mailsift.operators import reports

    return reports.ecdf(_meta_labeled(spark, root), "text_length")


def density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of a feature per class on a fixed grid."""
    from mailsift.operators import reports

    meta = _meta_labeled(spark, root).withColumn("log_length", F.log1p("text_length"))
    return reports.density(meta, "log_length")


def winsorize(spark: SparkSession, root: str) -> DataFrame:
    """A feature clipped at its 99th percentile within each class."""
    from mailsift.operators import reports

    return reports.winsorize(_meta_labeled(spark, root), "text_length")


def compare_classes(spark: SparkSession, root: str) -> DataFrame:
    """Per feature statistics by class, difference, ratio, verdict and rank."""
    from mailsift.operators import reports

    return reports.compare_classes(_meta_labeled(spark, root), text.TEXT_META_NUMERIC)


def t_test(spark: SparkSession, root: str) -> DataFrame:
    """Welch t test per feature, spam against ham."""
    from mailsift.operators import stats

    return stats.t_test(_meta_labeled(spark, root), text.TEXT_META_NUMERIC)


def cohens_d(spark: SparkSession, root: str) -> DataFrame:
    """Effect size and variance ratio per feature."""
    from mailsift.operators import stats

    return stats.cohens_d(_meta_labeled(spark, root), text.TEXT_META_NUMERIC)


def chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Label against time-zone region contingency with chi-square."""
    from mailsift.operators import stats

    return stats.chi_square(calendar_table(spark, root), "timezone_region")


def mann_whitney(spark: SparkSession, root: str) -> DataFrame:
    """Two-sided Mann-Whitney U per feature."""
    from mailsift.operators import stats

    return stats.mann_whitney(_meta_labeled(spark, root), text.TEXT_META_NUMERIC)


def ks_two_sample(spark: SparkSession, root: str) -> DataFrame:
    """Kolmogorov-Smirnov distance per feature."""
    from mailsift.operators import stats

    return stats.ks_two_sample(_meta_labeled(spark, root), text.TEXT_META_NUMERIC)


def distribution_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Histogram overlap and Jensen-Shannon distance per feature."""
    from mailsift.operators import stats

    return stats.distribution_overlap(_meta_labeled(spark, root), text.TEXT_META_NUMERIC)


def rank_features_auc(spark: SparkSession, root: str) -> DataFrame:
    """Single-feature AUC and a combined ranking score per feature."""
    from mailsift.operators import stats

    return stats.rank_features_auc(_meta_labeled(spark, root), text.TEXT_META_NUMERIC)


def information_value(spark: SparkSession, root: str) -> DataFrame:
    """Weight of evidence and information value per feature over decile bins."""
    from mailsift.operators import stats

    return stats.information_value(_meta_labeled(spark, root), text.TEXT_META_NUMERIC)


def correlation_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every feature pair, high pairs flagged."""
    from mailsift.operators import stats

    return stats.correlation_pairs(_meta_labeled(spark, root), text.TEXT_META_NUMERIC)


def label_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Point-biserial correlation of each feature with the label, ranked."""
    from mailsift.operators import history, profiles, stats

    m = messages(spark, root)
    meta = text.text_meta_features(m).join(m.select("email_id", "label", "sender"), "email_id")
    pit = history.pit_sender_history(m).select("email_id", "prior_spam_rate")
    whole = profiles.sender_summary(m).select("sender", "spam_rate")
    df = meta.join(pit, "email_id").join(whole, "sender")
    return stats.label_correlation(df, text.TEXT_META_NUMERIC + ["prior_spam_rate", "spam_rate"])


def select_discriminative(spark: SparkSession, root: str) -> DataFrame:
    """Weighted separation score per feature and the best per group."""
    from mailsift.operators import stats

    return stats.select_discriminative(_meta_labeled(spark, root), text.TEXT_META_NUMERIC)


def mine_threshold_rules(spark: SparkSession, root: str) -> DataFrame:
    """Per feature the lowest threshold reaching 90% spam precision."""
    from mailsift.operators import stats

    return stats.mine_threshold_rules(_meta_labeled(spark, root), text.TEXT_META_NUMERIC)


def complementary_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Feature pairs whose above-median flags are weakly correlated among spam."""
    from mailsift.operators import stats

    return stats.complementary_pairs(_meta_labeled(spark, root), text.TEXT_META_NUMERIC)


def shortcut_audit(spark: SparkSession, root: str) -> DataFrame:
    """Warnings when trivial length rules make the labelled corpus too easy."""
    from mailsift.operators import stats

    return stats.shortcut_audit(_meta_labeled(spark, root))
