"""Running totals within keys, for keys of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import saved

COMBINE = {
    "sum": (F.sum, lambda before, here: F.coalesce(before, F.lit(0)) + here),
    "bit_xor": (F.bit_xor, lambda before, here: F.coalesce(before, F.lit(0)).bitwiseXOR(here)),
}


def running_totals(rows: DataFrame, key: str, order: list[str], totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add each key's totals up to and including the row, in the order given.

    ``totals`` names the new columns: ("sum" or "bit_xor", a whole number).
    Rows are cut into ranges of key and order, so that a long key spreads over
    several tasks.  Each range adds up on its own; the totals of a key's earlier
    ranges then shift those of the later ones.  Only keys that a cut divides
    need that, of which there are fewer than ranges, so the shifts are broadcast.
    """
    values = rows.select("*", *[value.cast("long").alias(f"_{name}") for name, (_, value) in totals.items()])
    cut = saved(values.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    per_range = cut.groupBy(key, "_range").agg(*[COMBINE[kind][0](f"_{name}").alias(f"_{name}") for name, (kind, _) in totals.items()])
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_range.select(key, "_range", F.count("*").over(earlier).alias("_n"), *[
        COMBINE[kind][0](f"_{name}").over(earlier).alias(f"_before_{name}") for name, (kind, _) in totals.items()])
    so_far = Window.partitionBy(key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    here = cut.select(*rows.columns, "_range", *[
        COMBINE[kind][0](f"_{name}").over(so_far).alias(f"_{name}") for name, (kind, _) in totals.items()])
    return here.join(F.broadcast(shifts.where("_n > 0")), [key, "_range"], "left").select(*rows.columns, *[
        COMBINE[kind][1](F.col(f"_before_{name}"), F.col(f"_{name}")).alias(name) for name, (kind, _) in totals.items()])
