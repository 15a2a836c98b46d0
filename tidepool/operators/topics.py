"""Message-topic records in the row shape of Spark's Kafka source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import utf8_text

DEFAULT_TOPICS = ("test", "test-a")


def message_values(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key and value bytes decoded as UTF-8 text (invalid bytes become U+FFFD)."""
    return records.select("topic", "partition", "offset",
                          utf8_text(F.col("key")).alias("key"),
                          utf8_text(F.col("value")).alias("value"), *keep)


def latest_records(records: DataFrame) -> DataFrame:
    """The latest record of every (topic, key), by timestamp, offset and partition.

    Records without a key are left out; those with a null value stay, so that
    they still win over older records merged in later.
    """
    newest = F.max_by(F.struct("value", "partition", "offset", "timestamp"), F.struct("timestamp", "offset", "partition"))
    return (records.where("key is not null").groupBy("topic", "key").agg(newest.alias("newest"))
            .select("topic", "key", "newest.*"))


def subscribed(records: DataFrame, topics: tuple[str, ...] = DEFAULT_TOPICS) -> DataFrame:
    return records.where(F.col("topic").isin(list(topics)))


def as_messages(df: DataFrame, topic: str, value: str = "value", key: str | None = None) -> DataFrame:
    """Rows ready for a topic writer: ``topic``, ``key`` (null when keyless), ``value``."""
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(F.lit(topic).alias("topic"), key_col.alias("key"),
                     F.col(value).cast("string").alias("value"))
