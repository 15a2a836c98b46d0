"""Cut a table into shards of equal bytes by histogram sort.

Rows are ordered by a key.  To place the cuts, every round counts the bytes
below many candidate keys in all partitions at once and narrows the range that
each cut can lie in, until a candidate is close enough.  Only then do rows
move, once, each to the range it belongs to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import saved

KEY_BITS = 52


def text_order_key(text: str = "text", doc_id: str = "doc_id") -> Column:
    """A number that orders rows by a hash of the text, copies of a text by id, and equal rows by their place.

    So a cut can fall between rows that are equal in everything.
    """
    parts = [(F.xxhash64(text), 26), (F.xxhash64(doc_id), 14), (F.xxhash64(F.monotonically_increasing_id()), KEY_BITS - 40)]
    key, left = F.lit(0).cast("long"), KEY_BITS
    for value, bits in parts:
        left -= bits
        key = key + F.shiftrightunsigned(value, 64 - bits) * (1 << left)
    return key


def find_cuts(keys: DataFrame, n_shards: int, tolerance: float = 0.001, probes: int = 1024) -> list[int]:
    """Keys at which ``keys`` (key, size) falls into ``n_shards`` ranges of equal total size.

    Keys are whole numbers from 0 below 2**52.  Each range differs from its
    fair share by at most ``tolerance`` of it per cut, or by the rows that
    share one key.  Each round sends at most ``n_shards * probes`` sums to the
    driver; at most six rounds settle every cut.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / n_shards for i in range(1, n_shards)]
    cuts: dict[int, int] = {}
    ranges = {i: (0, 1 << KEY_BITS, 0) for i in range(len(targets))}
    while ranges:
        spans = sorted({(low, high) for low, high, _ in ranges.values()})
        cell = reduce(lambda rest, span: F.when(
            (F.col("key") >= span[0]) & (F.col("key") < span[1]),
            F.struct(F.lit(span[0]).cast("long").alias("low"),
                     F.floor((F.col("key") - span[0]) / max(1, (span[1] - span[0]) // probes)).alias("cell"))).otherwise(rest),
            spans, F.lit(None).cast("struct<low: long, cell: long>"))
        sums: dict[int, dict[int, int]] = {low: {} for low, _ in spans}
        for low, at, size in (keys.select(cell.alias("c"), "size").where("c is not null")
                              .groupBy("c.low", "c.cell").agg(F.sum("size")).collect()):
            sums[low][at] = size
        for i, (low, high, below) in list(ranges.items()):
            width = max(1, (high - low) // probes)
            edges = [(low, below)]
            for at in sorted(sums[low]):
                edges.append((low + at * width, below))
                below += sums[low][at]
                edges.append((min(high, low + (at + 1) * width), below))
            lower = max(edge for edge in edges if edge[1] <= targets[i])
            upper = min((edge for edge in edges if edge[1] > targets[i]), default=(high, below))
            best = min(lower, upper, key=lambda edge: abs(edge[1] - targets[i]))
            if abs(best[1] - targets[i]) <= tolerance * total / n_shards or upper[0] - lower[0] <= 1:
                cuts[i] = best[0]
                del ranges[i]
            else:
                ranges[i] = (lower[0], upper[0], lower[1])
    return [cuts[i] for i in sorted(cuts)]


def shard_of(key: Column, cuts: list[int]) -> Column:
    return reduce(lambda n, cut: n + (key >= cut).cast("int"), cuts, F.lit(0))


def shard_rows(rows: DataFrame, key: Column, size: Column, n_shards: int) -> DataFrame:
    """Add a last column ``shard``, from 0 to ``n_shards`` - 1, and move rows into key order.

    It replaces a column of that name, in upper or lower case.

    Every file written from the result holds a range of keys, so a shard is a
    run of files.  A null key counts as 0, a null size as nothing.
    """
    key = F.coalesce(key, F.lit(0)).cast("long")
    keys = saved(rows.select(key.alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size")), "keys")
    packed = rows.select(F.struct("*").alias("row"), key.alias("key"))
    packed = packed.select("row", "key", shard_of(F.col("key"), find_cuts(keys, n_shards)).alias("shard"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = [F.col("row")[name].alias(name) for name in rows.columns if name.lower() != "shard"]
    return packed.repartitionByRange(max(parts, n_shards), "key").select(*own, "shard")


def number_rows(sharded: DataFrame) -> DataFrame:
    """Add ``slot``, counting the rows of each shard from 0 without gaps.

    Each task numbers the rows that it holds, shard by shard; the counts of
    the tasks, one row per task and shard, then shift the numbers.
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ordered = sharded.sortWithinPartitions("shard")
    held = saved(ordered.select("*", F.spark_partition_id().alias("task_no"), row_in_task.alias("row_no")), "sharded")
    counts = held.groupBy("shard", "task_no").agg(F.count("*").alias("n"), F.min("row_no").alias("first_no"))
    earlier = Window.partitionBy("shard").orderBy("task_no").rowsBetween(Window.unboundedPreceding, -1)
    shifts = saved(counts.select("shard", "task_no", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_no")).alias("shift")), "shard-counts")
    return (held.join(shifts, ["shard", "task_no"])
            .select(*sharded.columns, (F.col("row_no") + F.col("shift")).alias("slot")))
