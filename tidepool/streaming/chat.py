"""Streaming chat jobs: label each message with its nearest saved cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool import sinks
from tidepool.functions.time import floor_to
from tidepool.operators import chat as ch
from tidepool.operators import clustering as cl
from tidepool.plans.clustering import saved_model
from tidepool.session import new_run_dir, use_utc
from tidepool.sources.tables import stream_table
from tidepool.streaming.runner import each_batch, read_batches, start

BATCH_SECONDS = 5

LABELLED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("text", T.StringType()), T.StructField("cluster", T.IntegerType()),
])


def chat_cluster_stream(events: DataFrame, model_path: str, output: str, quarantine: str,
                        checkpoint: str, preview_rows: int = 0, trigger: str | None = None):
    """Keep message texts of each batch, label each with the nearest center
    of the saved model, and write the batch to its own folder (a replayed
    batch replaces its folder).  Fails before starting when no model exists."""
    centers = cl.model_centers(cl.load_clusters(model_path))

    def batch(df: DataFrame, batch_id: int) -> None:
        classified = ch.classify_chat_events(df).persist()
        try:
            sinks.write_batch(ch.chat_event_rejects(classified), quarantine, batch_id)
            labelled = cl.assign_nearest(ch.chat_messages(classified), centers)
            if preview_rows:
                sinks.preview(labelled.select("text", "cluster"), preview_rows)
            sinks.write_batch(labelled, output, batch_id)
        finally:
            classified.unpersist()
    return start(events.writeStream.foreachBatch(each_batch(batch)), checkpoint, trigger)


def cluster_counts(labelled: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Messages per arrival batch and cluster."""
    return (labelled.withColumn("batch_start", floor_to(F.col("received_at"), batch_seconds))
            .groupBy("batch_start", "cluster").agg(F.count(F.lit(1)).alias("messages")))


def _replay(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    root = new_run_dir(spark, "chat_cluster_stream")
    chat_cluster_stream(stream_table(spark, data_dir, "chat_events"), saved_model(spark, data_dir),
                        f"{root}/output", f"{root}/quarantine", f"{root}/checkpoint", preview_rows=10)
    return read_batches(spark, f"{root}/output", LABELLED_SCHEMA).drop("batch_id")


def run_chat_cluster_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the chat events against the saved model of the training texts."""
    return _replay(spark, data_dir).select("event_id", "text", "cluster")


def run_chat_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per 5-second arrival batch and cluster, from the chat replay."""
    return cluster_counts(_replay(spark, data_dir))
