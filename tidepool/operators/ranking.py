"""Ranks: top-k inside groups and a dense numbering over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import new_run_dir
from tidepool.sinks import table_sink


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    A row-number filter lets Spark cut each group to k rows before the
    shuffle (a partial group limit), so a large group never moves whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number every row 1..N by ``order`` without gathering them in one task.

    Rows are range-partitioned on the order, numbered within their range,
    and each range is offset by the sizes of the ranges before it; only the
    per-range sizes (one row per range) are combined in one place.  The ranges
    are written to a table first: two range shuffles of the same rows may cut
    them differently.  The order must be total (break ties) for the numbering
    to be repeatable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = table_sink(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()),
                        new_run_dir(spark, "ranges"))
    local = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_size")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_offset") + F.col("_pos")).cast("int"))
            .drop("_part", "_pos", "_offset"))
