"""Starting stream queries and reading back what their batches wrote."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidepool import sinks
from tidepool.sources.tables import small_table

# Streams whose results add up over batches merge their folders this often.
MERGE_EVERY = 500


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None,
          wait: bool = True) -> StreamingQuery:
    """Start a stream with its checkpoint.

    With ``trigger`` (e.g. ``"10 seconds"``) the query runs a batch at that
    interval until stopped; without one it processes everything available
    and stops, which is how a replay or a scheduled catch-up run works.
    Either way, a restart on the same checkpoint resumes after the last
    committed batch.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    query = writer.start()
    if wait and not trigger:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"stream failed: {error}")
    return query


def each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function so empty batches write nothing."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        fn(batch, batch_id)
    return run


def read_batches(spark: SparkSession, root: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """All batch folders under ``root`` with their ``batch_id``; empty when
    no batch has written yet.  CSV rows are one line each, so that large files
    can be read in pieces."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        reader = spark.read.schema(full)
        if fmt == "csv":
            return sinks.from_one_line(reader.options(**sinks.CSV_OPTIONS).csv(root))
        if fmt == "json":
            return reader.option("timestampFormat", sinks.TS_FORMAT).json(root)
        return reader.parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return small_table(spark, [], full)


def merge_batches(spark: SparkSession, root: str, schema: T.StructType, batch_id: int, every: int,
                  merge: Callable[[DataFrame], DataFrame]) -> None:
    """After each ``every`` batches, put what they wrote through ``merge`` into one table.

    ``read_merged`` then reads that table instead of the batches' folders, which
    may be archived or deleted.  Rows are sorted by the first column, so reads of
    a span of time skip most of them.  A batch that is replayed later holds the
    same rows, so its merged rows stay right.
    """
    if (batch_id + 1) % every:
        return
    recent = _unmerged(spark, root, schema)
    if not recent.isEmpty():
        merged = merge(recent.drop("batch_id")).select(schema.fieldNames())
        sinks.write_batch(merged.sort(schema.fieldNames()[0]), _merged_root(root), batch_id)


def read_merged(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """What all batches under ``root`` wrote, partly merged.  The caller merges the rest."""
    merged = read_batches(spark, _merged_root(root), schema)
    return merged.unionByName(_unmerged(spark, root, schema)).drop("batch_id")


def _merged_root(root: str) -> str:
    return f"{root.rstrip('/')}-merged"


def _unmerged(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    last = read_batches(spark, _merged_root(root), schema).agg(F.max("batch_id")).first()[0]
    return read_batches(spark, root, schema).where(F.col("batch_id") > (-1 if last is None else last))
