"""Named input tables and their declared schemas.

Each raw dataset lives as ``<data_dir>/<name>.parquet``.  The schemas are
declared so that streaming reads never infer and batch reads fail fast when
a landed file drifts from the expected shape.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRADE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

COMPANY_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("screen_name", T.StringType())])),
    T.StructField("geo", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
    T.StructField("retweet_count", T.IntegerType()),
])

SENTENCE_SCORES = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("score", T.IntegerType()),
])

WORD_WEIGHTS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

CHAT_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

TRAINING_TEXTS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

KV_STORE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.IntegerType()),
])

KV_WRITES = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.IntegerType()),
])

# Every effective write of the keyed table, with the period that it began.
KV_HISTORY = T.StructType([
    *KV_WRITES.fields,
    T.StructField("begins", T.BooleanType()),
    T.StructField("valid_to", T.TimestampType()),
])

COURSES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("fee", T.DoubleType()),
    T.StructField("venue", T.StringType()),
    T.StructField("duration", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "trade_lines": TRADE_LINES,
    "company_lines": COMPANY_LINES,
    "posts": POSTS,
    "sentence_scores": SENTENCE_SCORES,
    "word_weights": WORD_WEIGHTS,
    "chat_events": CHAT_EVENTS,
    "training_texts": TRAINING_TEXTS,
    "topic_records": TOPIC_RECORDS,
    "kv_store": KV_STORE,
    "kv_writes": KV_WRITES,
    "courses": COURSES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared column order and types."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def small_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A table of a few rows that the caller holds.

    They travel as Arrow data, which Spark reads by itself.  Plain rows would
    start Python workers on the executors, only to unpack them.
    """
    columns = {field.name: pa.array([row[i] for row in rows]) for i, field in enumerate(schema.fields)}
    return spark.createDataFrame(pa.table(columns), schema)


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the landed files of one table as a stream, with its declared schema.

    What lands for ``name`` is called ``name*.parquet``: single files, or
    folders of part files as Spark writes them.  Each new file is picked up
    once, and progress lives in the query checkpoint.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")
