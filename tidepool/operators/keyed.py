"""A keyed table: one-pass column statistics and upserts.

The store's connector is kept apart (``tidepool.sources.files``); the
logic here works on any DataFrame with ``key`` and ``value`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def column_stats(df: DataFrame, col: str = "value", suffix: str = "value") -> DataFrame:
    """Count, mean, population standard deviation, largest and smallest of
    the non-null values, in one aggregation pass."""
    return df.agg(
        F.count(col).alias("n"),
        F.avg(col).alias("mean"),
        F.stddev_pop(col).alias("stdev"),
        F.max(col).alias(f"max_{suffix}"),
        F.min(col).alias(f"min_{suffix}"))


def last_writes(writes: DataFrame) -> DataFrame:
    """Per key, the value of its last write with a non-null value, in order
    of (written_at, write_id).  Keys whose writes are all null keep a row
    with a null ``last_value``.

    ``max_by`` is combined partially before the shuffle, so a hot key's
    writes reach the final step as a few partial results.
    """
    order = F.when(F.col("value").isNotNull(), F.struct("written_at", "write_id"))
    return writes.groupBy("key").agg(F.max_by("value", order).alias("last_value"))


def upsert(store: DataFrame, writes: DataFrame) -> DataFrame:
    """The store after applying the writes: a null written value leaves the
    stored one; keys compare as exact text; new keys are added."""
    merged = store.select("key", F.col("value").alias("stored")).join(last_writes(writes), "key", "full")
    return merged.select("key", F.coalesce("last_value", "stored").cast("int").alias("value"))


def merge_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """The history of every key after further writes, in whatever order they come.

    ``changes`` and ``history`` hold writes (write_id, written_at, key, value);
    a stored value without a time comes before all others.  Null values change
    nothing.  Of a key's writes at one instant the last by write_id stays.  The
    result also has ``begins``, whether the write began a period with a new
    value, and ``valid_to``, when that period ended.  Writes that repeat a value
    are kept, as an earlier write that comes later may give them an effect.
    """
    columns = ["key", "written_at", "write_id", "value"]
    writes = history.select(columns).unionByName(changes.select(columns)).where("value is not null")
    last = writes.groupBy("key", "written_at").agg(
        F.max(F.struct(F.coalesce("write_id", F.lit(-(2 ** 63))).alias("order"), "write_id", "value")).alias("last"))
    in_order = Window.partitionBy("key").orderBy("written_at")
    marked = last.select("key", "written_at", "last.write_id", "last.value").withColumn(
        "begins", ~F.lag("value").over(in_order).eqNullSafe(F.col("value")))
    later = Window.partitionBy("key").orderBy(F.desc("written_at")).rowsBetween(Window.unboundedPreceding, -1)
    ended = F.last(F.when(F.col("begins"), F.col("written_at")), ignorenulls=True).over(later)
    return marked.withColumn("valid_to", F.when(F.col("begins"), ended))


def value_periods(history: DataFrame) -> DataFrame:
    """Periods with one unchanged value from the rows of ``merge_history``."""
    return history.where("begins").select("key", "value", F.col("written_at").alias("valid_from"), "valid_to")


def values_at(history: DataFrame, moment: Column) -> DataFrame:
    """The table (key, value) as it was right after ``moment``; keys without a value then are missing."""
    periods = value_periods(history)
    began = F.coalesce(F.col("valid_from") <= moment, F.lit(True))
    return periods.where(began & F.coalesce(F.col("valid_to") > moment, F.lit(True))).select("key", "value")
