"""Updates of keyed tables: only touched buckets change, and history doesn't depend on the order of writes."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidepool.operators import keyed as kv
from tidepool.plans import keyed
from tidepool.sources.buckets import BucketTable
from tidepool.sources.tables import KV_HISTORY, KV_STORE, KV_WRITES, read_table

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_an_update_writes_only_its_buckets(spark, scratch):
    path = os.path.join(scratch, "table")
    table = BucketTable(path, KV_STORE, buckets=16)
    assert table.version(spark) == 0 and table.read(spark).isEmpty()
    rows = spark.range(1000).select(F.concat(F.lit("k"), "id").alias("key"), F.col("id").cast("int").alias("value"))
    table.update(rows, lambda _, new: new)
    before = files(os.path.join(path, "data"))
    old_view = table.read(spark)
    writes = spark.createDataFrame([(1, T0, "k5", -5), (2, T0, "k5", None)], KV_WRITES)
    after = table.update(writes, kv.upsert)
    written = files(os.path.join(path, "data")) - before
    assert {os.path.basename(os.path.dirname(f)) for f in written} == {
        f"bucket={rows.where(F.col('key') == 'k5').select(F.pmod(F.hash('key'), F.lit(16))).first()[0]}"}
    assert after.count() == 1000 and after.where("key = 'k5'").first().value == -5
    assert old_view.where("key = 'k5'").first().value == 5  # a reader that began earlier keeps its view


def test_a_failed_update_changes_nothing(spark, scratch):
    table = BucketTable(os.path.join(scratch, "table"), KV_STORE)
    rows = spark.createDataFrame([("a", 1)], KV_STORE)
    table.update(rows, lambda _, new: new)
    with pytest.raises(Exception):
        table.update(rows, lambda old, _: old.withColumn("value", F.raise_error(F.lit("broken")).cast("int")))
    assert table.version(spark) == 1 and [tuple(r) for r in table.read(spark).collect()] == [("a", 1)]


def test_history_example_and_late_writes(spark):
    at = [T0 + timedelta(minutes=i) for i in range(5)]
    store = spark.createDataFrame([("a", 1), ("n", None)], KV_STORE)
    writes = [(1, at[1], "a", None), (2, at[2], "a", 1), (3, at[3], "a", 5), (4, at[3], "a", 4), (5, at[3], "a", None)]
    empty = spark.createDataFrame([], KV_HISTORY)
    stored = kv.merge_history(empty, spark.createDataFrame([], KV_WRITES).unionByName(store, allowMissingColumns=True))
    history = kv.merge_history(stored, spark.createDataFrame(writes, KV_WRITES))
    minute = lambda name: (F.unix_seconds(name) - int(T0.timestamp())) / 60
    rows = lambda df: sorted(tuple(r) for r in kv.value_periods(df).select(
        "key", "value", F.coalesce(minute("valid_from"), F.lit(-1.0)), F.coalesce(minute("valid_to"), F.lit(99.0))).collect())
    assert rows(history) == [("a", 1, -1.0, 3.0), ("a", 4, 3.0, 99.0)]
    late = kv.merge_history(history, spark.createDataFrame([(6, at[1], "a", 8)], KV_WRITES))
    assert rows(late) == [("a", 1, -1.0, 1.0), ("a", 1, 2.0, 3.0), ("a", 4, 3.0, 99.0), ("a", 8, 1.0, 2.0)]
    assert [tuple(r) for r in kv.values_at(late, F.lit(at[1])).collect()] == [("a", 8)]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_history_in_parts_and_again(spark, data_root, scratch, scale):
    folder = os.path.join(data_root, scale)
    whole = sorted(map(repr, keyed.keyed_value_history(spark, folder, os.path.join(scratch, "one")).collect()))
    table = BucketTable(os.path.join(scratch, "two"), KV_HISTORY, buckets=8)
    writes = read_table(spark, folder, "kv_writes")
    stored = writes.limit(0).unionByName(read_table(spark, folder, "kv_store"), allowMissingColumns=True)
    for part in (writes.where("write_id % 3 = 2"), stored, writes.where("write_id % 3 < 2"), writes.where("write_id % 5 = 1")):
        table.update(part, kv.merge_history)
    assert sorted(map(repr, kv.value_periods(table.read(spark)).collect())) == whole
    open_now = kv.value_periods(table.read(spark)).where("valid_to is null").select("key", "value")
    merged = keyed.merged_store(spark, folder).where("value is not null")
    assert open_now.exceptAll(merged).isEmpty() and open_now.count() == merged.count()
