"""Structured Streaming jobs over arriving mail records.

All three jobs write with ``foreachBatch`` into tables partitioned by the
micro-batch id, overwriting only that batch's partition. A batch that is
replayed after a failure or restart therefore rewrites the same partition, so
together with the stream checkpoint every record lands exactly once. No
watermark is used: late records (old dates arriving after newer ones) are
kept.

* :func:`start_mail_ingest` cleans raw records into the message table and a
  quarantine. Null receivers are numbered per archive across batches with a
  small per-batch counter table; records must arrive in locator order.
* :func:`start_sender_history` keeps a history table of arrived messages and
  a per-sender state snapshot per batch, and emits the point-in-time sender
  features of every message from the batch's earliest new message on (late
  records move later messages' values). The current value of a message is its
  latest emitted row.
* :func:`start_edge_counts` maintains sender-receiver counts in the stream's
  state store and upserts changed edges as a change log; the current edge
  table is the latest row per edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailsift.operators.ordering import MESSAGE_ORDER, running_totals
from mailsift.sources import mail
from mailsift.sources.tables import MAIL_RAW_SCHEMA

MESSAGE_STREAM_COLUMNS = ["email_id", "sender", "receiver", "utc_date", "label"]


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception:
        return None


def _stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )


def start_mail_ingest(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Clean arriving raw records into ``{table_dir}/messages`` and ``{table_dir}/quarantine``."""
    messages_path = f"{table_dir}/messages"
    rejects_path = f"{table_dir}/quarantine"
    counters_path = f"{table_dir}/receiver_counters"

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        prior = _read_if_present(s, counters_path)
        offsets = None
        if prior is not None:
            offsets = prior.filter(F.col("batch_id") < batch_id).groupBy("corpus").agg(F.sum("nulls").alias("offset"))
        cleaned = mail.clean_mail(batch, receiver_offsets=offsets)
        counts = batch.filter(F.col("receiver").isNull()).groupBy("corpus").agg(F.count(F.lit(1)).alias("nulls"))
        _write_batch(counts, counters_path, batch_id)
        _write_batch(cleaned.messages.drop("subject", "body"), messages_path, batch_id)
        _write_batch(cleaned.rejects, rejects_path, batch_id)

    return (
        _stream(spark, source_dir, MAIL_RAW_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def ingested_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/messages").drop("batch_id")


def _latest_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows of the newest partition of ``path`` written by an earlier batch, or None."""
    table = _read_if_present(spark, path)
    if table is None:
        return None
    prev = table.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if prev is None:
        return None
    return table.filter(F.col("batch_id") == prev).drop("batch_id")


def start_sender_history(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, schema, files_per_batch: int = 1
) -> StreamingQuery:
    """Emit point-in-time sender history for arriving messages into ``{table_dir}/features``.

    Per-sender state (messages and spam so far) is kept as one snapshot per
    batch in ``{table_dir}/state``. For a batch whose earliest message is at
    order key T, the totals strictly before T are the previous snapshot minus
    the stored messages at or after T (normally none, or a few late ones), so
    a batch costs a pass over the sender state and the rows from T on, never
    a pass over the whole history.
    """
    history_path = f"{table_dir}/history"
    features_path = f"{table_dir}/features"
    state_path = f"{table_dir}/state"
    key = F.struct("utc_date", "email_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        _write_batch(batch.select(*MESSAGE_STREAM_COLUMNS), history_path, batch_id)
        history = s.read.parquet(history_path)
        new = history.filter(F.col("batch_id") == batch_id).drop("batch_id")
        state = _latest_before(s, state_path, batch_id)
        if state is None:
            state = s.createDataFrame([], "sender string, n bigint, spam bigint")
        added = new.groupBy("sender").agg(F.count(F.lit(1)).alias("dn"), F.sum("label").cast("long").alias("ds"))
        next_state = state.join(added, "sender", "full").select(
            "sender",
            (F.coalesce(F.col("n"), F.lit(0)) + F.coalesce(F.col("dn"), F.lit(0))).cast("long").alias("n"),
            (F.coalesce(F.col("spam"), F.lit(0)) + F.coalesce(F.col("ds"), F.lit(0))).cast("long").alias("spam"),
        )
        first_new = new.agg(F.min(key).alias("t")).first()["t"]
        if first_new is not None:
            t = F.struct(
                F.lit(first_new["utc_date"]).cast("timestamp_ntz").alias("utc_date"), F.lit(first_new["email_id"]).alias("email_id")
            )
            old_after = history.filter((F.col("batch_id") < batch_id) & (key >= t)).drop("batch_id")
            moved = old_after.groupBy("sender").agg(F.count(F.lit(1)).alias("mn"), F.sum("label").cast("long").alias("ms"))
            before = state.join(moved, "sender", "left").select(
                "sender",
                (F.col("n") - F.coalesce(F.col("mn"), F.lit(0))).alias("bn"),
                (F.col("spam") - F.coalesce(F.col("ms"), F.lit(0))).alias("bs"),
            )
            totals = before.agg(F.sum("bn").alias("gn"), F.sum("bs").alias("gs")).first()
            gn, gs = int(totals["gn"] or 0), int(totals["gs"] or 0)
            rows = old_after.unionByName(new).select("email_id", "sender", "utc_date", "label")
            ranked = running_totals(
                rows, [], MESSAGE_ORDER, sums={"_gn": F.lit(1).cast("long"), "_gs": F.col("label").cast("long")}
            )
            ranked = running_totals(
                ranked, ["sender"], MESSAGE_ORDER, sums={"_pn": F.lit(1).cast("long"), "_ps": F.col("label").cast("long")}
            )
            out = ranked.join(before, "sender", "left")
            n_prior = F.col("_gn") + F.lit(gn)
            prior = F.when(n_prior > 0, (F.col("_gs") + F.lit(gs)) / n_prior).otherwise(F.lit(0.0))
            count = F.col("_pn") + F.coalesce(F.col("bn"), F.lit(0))
            spam = F.col("_ps") + F.coalesce(F.col("bs"), F.lit(0))
            feats = out.select(
                "email_id",
                "sender",
                count.cast("long").alias("prior_count"),
                spam.cast("long").alias("prior_spam_count"),
                F.when(count > 0, spam / count).otherwise(prior).cast("double").alias("prior_spam_rate"),
                (count == 0).cast("int").alias("is_first_message"),
            )
            _write_batch(feats, features_path, batch_id)
        _write_batch(next_state, state_path, batch_id)

    return (
        _stream(spark, source_dir, schema, files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_sender_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Latest emitted row of every message."""
    rows = spark.read.parquet(f"{table_dir}/features")
    w = Window.partitionBy("email_id").orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch_id")


def start_edge_counts(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, schema, files_per_batch: int = 1
) -> StreamingQuery:
    """Running (sender, receiver) message, spam and ham counts, upserted into ``{table_dir}/edges``."""
    edges_path = f"{table_dir}/edges"
    counts = (
        _stream(spark, source_dir, schema, files_per_batch)
        .groupBy("sender", "receiver")
        .agg(
            F.count(F.lit(1)).alias("weight"),
            F.sum((F.col("label") == 1).cast("long")).alias("spam_count"),
            F.sum((F.col("label") == 0).cast("long")).alias("ham_count"),
        )
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, edges_path, batch_id)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{table_dir}/edges")
    w = Window.partitionBy("sender", "receiver").orderBy(F.col("batch_id").desc())
    return (
        rows.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select("sender", "receiver", F.col("weight").cast("long"), F.col("spam_count").cast("long"), F.col("ham_count").cast("long"))
    )
