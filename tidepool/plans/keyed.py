"""Keyed-table jobs: column statistics and applying pending writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import keyed as kv
from tidepool.session import new_run_dir, use_utc
from tidepool.sources.buckets import BucketTable
from tidepool.sources.tables import KV_HISTORY, KV_STORE, read_table


def keyed_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation and extremes of the stored values."""
    return kv.column_stats(read_table(spark, data_dir, "kv_store"))


def merged_store(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return kv.upsert(read_table(spark, data_dir, "kv_store"), read_table(spark, data_dir, "kv_writes"))


def latest_version(spark: SparkSession, path: str) -> int:
    """How often the keyed table under ``path`` was written; 0 for never."""
    return BucketTable(path, KV_STORE).version(spark)


def keyed_upsert(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The keyed table after the pending writes, written back.

    ``output`` is the table's folder.  Its first update also takes in the
    stored values; later ones rewrite only the buckets that the writes touch.
    """
    use_utc(spark)
    table = BucketTable(output or new_run_dir(spark, "kv_store"), KV_STORE)
    if table.version(spark) == 0:
        return table.update(merged_store(spark, data_dir), lambda _, merged: merged)
    return table.update(read_table(spark, data_dir, "kv_writes"), kv.upsert)


def keyed_value_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every value that each key has had, and when, kept as a table under ``output`` and updated in place."""
    use_utc(spark)
    table = BucketTable(output or new_run_dir(spark, "kv_history"), KV_HISTORY)
    writes = read_table(spark, data_dir, "kv_writes")
    if table.version(spark) == 0:
        writes = writes.unionByName(read_table(spark, data_dir, "kv_store"), allowMissingColumns=True)
    return kv.value_periods(table.update(writes, kv.merge_history))


def upserted_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value statistics of the keyed table after the pending writes."""
    return kv.column_stats(merged_store(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect) over the raw tables.

KEYED_COLUMN_STATS_SQL = """
SELECT count(value) AS n, avg(value) AS mean, stddev_pop(value) AS stdev,
       max(value) AS max_value, min(value) AS min_value FROM kv_store"""

MERGED_STORE_CTE = """
WITH last_writes AS (
  SELECT key, arg_max(value, (epoch_us(written_at), write_id)) FILTER (WHERE value IS NOT NULL)
           AS last_value
  FROM kv_writes GROUP BY key),
merged AS (
  SELECT coalesce(s.key, w.key) AS key, CAST(coalesce(w.last_value, s.value) AS INTEGER) AS value
  FROM kv_store s FULL OUTER JOIN last_writes w ON s.key = w.key)
"""

KEYED_UPSERT_SQL = MERGED_STORE_CTE + "SELECT key, value FROM merged"

UPSERTED_COLUMN_STATS_SQL = MERGED_STORE_CTE + """
SELECT count(value) AS n, avg(value) AS mean, stddev_pop(value) AS stdev,
       max(value) AS max_value, min(value) AS min_value FROM merged"""

KEYED_VALUE_HISTORY_SQL = """
WITH events AS (
  SELECT key, value, NULL AS began, 0 AS write_id FROM kv_store
  UNION ALL SELECT key, value, written_at, write_id FROM kv_writes),
instants AS (SELECT key, began, arg_max(value, write_id) AS value FROM events WHERE value IS NOT NULL GROUP BY key, began),
changes AS (
  SELECT * FROM (SELECT *, lag(value) OVER (PARTITION BY key ORDER BY began NULLS FIRST) AS before FROM instants)
  WHERE value IS DISTINCT FROM before)
SELECT key, value, began AS valid_from, lead(began) OVER (PARTITION BY key ORDER BY began NULLS FIRST) AS valid_to
FROM changes"""
