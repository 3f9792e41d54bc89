"""Cleaning of exported mail records into the message table M.

M has one row per kept record, keyed by ``email_id`` (the record locator) and
ordered everywhere by ``(utc_date, email_id)``:

``email_id, corpus, sender, receiver, date, timezone_offset, utc_date,
subject, body, full_text, urls, label``

Records are rejected, first failing reason wins, as ``no_sender`` (null,
empty or ``nan`` after normalisation), ``bad_date`` (header does not parse)
or ``no_label``. Null receivers become ``na1, na2, ...`` numbered by record
locator within each archive, counted before any record is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.addresses import normalize_receiver, normalize_sender
from mailsift.functions.dates import to_utc, with_parsed_date
from mailsift.operators.ordering import running_totals
from mailsift.session import work_dir
from mailsift.sources.tables import MAIL_RAW_SCHEMA, read_table, require_columns

MESSAGE_COLUMNS = [
    "email_id",
    "corpus",
    "sender",
    "receiver",
    "date",
    "timezone_offset",
    "utc_date",
    "subject",
    "body",
    "full_text",
    "urls",
    "label",
]

REJECT_REASONS = ["no_sender", "bad_date", "no_label"]


@dataclass
class CleanedMail:
    messages: DataFrame
    rejects: DataFrame


def _normalised(raw: DataFrame) -> DataFrame:
    sender = normalize_sender(F.col("sender"))
    return with_parsed_date(raw, "date", "_parsed").select(
        F.col("record_id").alias("email_id"),
        "corpus",
        sender.alias("sender"),
        normalize_receiver(F.col("receiver")).alias("receiver"),
        "_parsed",
        F.coalesce(F.col("subject"), F.lit("")).alias("subject"),
        F.coalesce(F.col("body"), F.lit("")).alias("body"),
        F.coalesce(F.col("urls"), F.lit(0)).cast("int").alias("urls"),
        F.col("label").cast("int").alias("label"),
    )


def _fill_receivers(rows: DataFrame, corpus_prefix: bool = False, offsets: DataFrame | None = None) -> DataFrame:
    """Number null receivers per archive by record locator, without a per-archive task.

    ``offsets`` (corpus, offset) continues the numbering of earlier batches.
    """
    present = rows.filter(F.col("receiver").isNotNull())
    missing = rows.filter(F.col("receiver").isNull())
    numbered = running_totals(
        missing, ["corpus"], ["email_id"], sums={"_k": F.lit(1).cast("long")}, inclusive=True
    )
    if offsets is not None:
        numbered = numbered.join(F.broadcast(offsets), "corpus", "left").withColumn(
            "_k", F.col("_k") + F.coalesce(F.col("offset"), F.lit(0))
        ).drop("offset")
    label = F.concat(F.lit("na"), F.col("_k").cast("string"))
    if corpus_prefix:
        label = F.concat(F.col("corpus"), F.lit(":"), label)
    numbered = numbered.withColumn("receiver", label).drop("_k")
    return present.unionByName(numbered)


def clean_mail(raw: DataFrame, corpus_prefix: bool = False, receiver_offsets: DataFrame | None = None) -> CleanedMail:
    """Clean raw mail records into M plus a quarantine of rejected records with a reason."""
    require_columns(raw, MAIL_RAW_SCHEMA.fieldNames(), "mail records")
    rows = _fill_receivers(_normalised(raw), corpus_prefix, receiver_offsets)
    sender = F.col("sender")
    reason = (
        F.when(sender.isNull() | (sender == "") | (sender == "nan"), F.lit("no_sender"))
        .when(~F.col("_parsed.ok"), F.lit("bad_date"))
        .when(F.col("label").isNull(), F.lit("no_label"))
    )
    tagged = rows.withColumn("reject_reason", reason)
    kept = tagged.filter(F.col("reject_reason").isNull())
    local = F.col("_parsed.local_date")
    offset = F.col("_parsed.timezone_offset")
    messages = kept.select(
        "email_id",
        "corpus",
        "sender",
        "receiver",
        local.alias("date"),
        offset.alias("timezone_offset"),
        to_utc(local, offset).alias("utc_date"),
        "subject",
        "body",
        F.concat(F.col("subject"), F.lit(" "), F.col("body")).alias("full_text"),
        "urls",
        "label",
    )
    rejects = tagged.filter(F.col("reject_reason").isNotNull()).select(
        F.col("email_id").alias("record_id"), "corpus", "reject_reason"
    )
    return CleanedMail(messages, rejects)


def union_corpora(corpora: dict[str, DataFrame]) -> DataFrame:
    """Bag union of separately exported archives by column name, tagging each row's ``corpus``.

    Columns missing from an archive are null; the result can be passed to
    :func:`clean_mail` once it carries every raw column.
    """
    if not corpora:
        raise ValueError("no corpora given")
    tagged = [df.withColumn("corpus", F.lit(name)) for name, df in corpora.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


# Staged M per (application, input folder): cleaned once, then read as Parquet.
_STAGED: dict[tuple[str, str], str] = {}


def load_messages(spark: SparkSession, root: str, staged: bool = True) -> DataFrame:
    """M built from ``{root}/mail_raw.parquet``.

    With ``staged`` (the default) the cleaned table is written once per Spark
    application as Parquet below the shared checkpoint folder and every later
    job reads it back, so date parsing and receiver numbering run once and
    downstream scans keep column pruning and filter pushdown.
    """
    if not staged:
        return clean_mail(read_table(spark, root, "mail_raw")).messages
    key = (spark.sparkContext.applicationId, root)
    path = _STAGED.get(key)
    if path is None:
        path = f"{work_dir(spark, 'messages')}/messages"
        clean_mail(read_table(spark, root, "mail_raw")).messages.write.parquet(path)
        _STAGED[key] = path
    return spark.read.parquet(path)


def parse_dates(raw: DataFrame) -> DataFrame:
    """One row per record whose date header parses: local wall time and the offset as written."""
    return (
        with_parsed_date(raw, "date", "p")
        .filter(F.col("p.ok"))
        .select("record_id", F.col("p.local_date").alias("local_date"), F.col("p.timezone_offset").alias("timezone_offset"))
    )


def write_messages(cleaned: CleanedMail, out_dir: str) -> tuple[str, str]:
    """Write M and the quarantine as Parquet below ``out_dir``; return both paths."""
    messages_path = f"{out_dir}/messages"
    rejects_path = f"{out_dir}/quarantine"
    cleaned.messages.write.mode("errorifexists").parquet(messages_path)
    cleaned.rejects.write.mode("errorifexists").parquet(rejects_path)
    return messages_path, rejects_path


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Per archive: records in, drops per first failing reason, retained, zone split, empty texts."""
    cleaned = clean_mail(raw)
    drops = cleaned.rejects.groupBy("corpus").agg(
        *[F.count_if(F.col("reject_reason") == r).alias(r) for r in REJECT_REASONS]
    )
    kept = cleaned.messages.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("retained"),
        F.count_if(F.col("timezone_offset").isNotNull()).alias("zone_present"),
        F.count_if(F.col("timezone_offset").isNull()).alias("zone_missing"),
        F.count_if(F.regexp_replace(F.col("full_text"), r"^\s+|\s+$", "") == "").alias("empty_text"),
    )
    rows_in = raw.groupBy("corpus").agg(F.count(F.lit(1)).alias("rows_in"))
    out = rows_in.join(drops, "corpus", "left").join(kept, "corpus", "left")
    counts = REJECT_REASONS + ["retained", "zone_present", "zone_missing", "empty_text"]
    return out.select(
        "corpus",
        F.col("rows_in").cast("long"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )
