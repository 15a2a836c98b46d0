"""Streaming topic job: decode the records of two subscribed topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidepool import sinks
from tidepool.operators import topics as tp
from tidepool.session import new_run_dir, use_utc
from tidepool.sources.tables import stream_table
from tidepool.streaming.runner import MERGE_EVERY, each_batch, merge_batches, read_batches, read_merged, start

VALUE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def topic_value_stream(records: DataFrame, output: str, checkpoint: str,
                       topics: tuple[str, ...] = tp.DEFAULT_TOPICS, preview_rows: int = 0,
                       trigger: str | None = None):
    """Decode key and value of each record of the subscribed topics and write
    every batch to its own folder.  ``records`` is a topic reader's stream
    (``tidepool.sources.files.topic_stream``) or a replay of landed records."""
    decoded = tp.message_values(tp.subscribed(records, topics))

    def batch(df: DataFrame, batch_id: int) -> None:
        if preview_rows:
            sinks.preview(df.select("value"), preview_rows)
        sinks.write_batch(df, output, batch_id)
    return start(decoded.writeStream.foreachBatch(each_batch(batch)), checkpoint, trigger)


def run_topic_value_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed topic records through the two-topic subscription."""
    root = new_run_dir(spark, "topic_value_stream")
    topic_value_stream(stream_table(spark, data_dir, "topic_records"), f"{root}/output",
                       f"{root}/checkpoint", preview_rows=10)
    return read_batches(spark, f"{root}/output", VALUE_SCHEMA).drop("batch_id")


LATEST_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
])


def latest_value_stream(records: DataFrame, output: str, checkpoint: str, merge_every: int = MERGE_EVERY,
                        trigger: str | None = None):
    """Write the latest record per topic and key of every batch to its own folder.

    Deletions are written too, so ``read_latest_values`` gives the same table
    in whatever order the records arrive.
    """
    decoded = tp.message_values(records, keep=("timestamp",))

    def batch(df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(tp.latest_records(df), output, batch_id)
        merge_batches(df.sparkSession, output, LATEST_SCHEMA, batch_id, merge_every, tp.latest_records)
    return start(decoded.writeStream.foreachBatch(each_batch(batch)), checkpoint, trigger)


def read_latest_values(spark: SparkSession, output: str) -> DataFrame:
    """The current value of every key that its latest record does not delete."""
    return tp.latest_records(read_merged(spark, output, LATEST_SCHEMA)).where("value is not null")


def run_topic_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed records of all topics into a table of latest values."""
    use_utc(spark)
    root = new_run_dir(spark, "topic_latest_values")
    latest_value_stream(stream_table(spark, data_dir, "topic_records"), f"{root}/output", f"{root}/checkpoint")
    return read_latest_values(spark, f"{root}/output")


TOPIC_LATEST_VALUES_SQL = """
SELECT topic, decode(key) AS key, decode(value) AS value, partition, "offset", timestamp
FROM (SELECT DISTINCT ON (topic, key) * FROM topic_records WHERE key IS NOT NULL
      ORDER BY topic, key, timestamp DESC, "offset" DESC, partition DESC)
WHERE value IS NOT NULL"""
