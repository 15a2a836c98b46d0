"""Keyed tables in which an update rewrites only the parts it touches.

Rows lie in buckets by the hash of their key.  An update writes the buckets
that it changes to a new folder and then, in one small file, a new list of
every bucket's current folder.  Readers follow the newest list, so they see an
update whole or not at all, and a failed update leaves the table as it was.
Folders that no list needs any more are left to the user.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIST_SCHEMA = T.StructType([T.StructField("folders", T.MapType(T.IntegerType(), T.StringType())), T.StructField("version", T.LongType())])


@dataclass(frozen=True)
class BucketTable:
    """The table under ``path`` with the given columns.  One writer at a time may update it.

    ``buckets`` must stay the same for the life of a table.  An update of a
    large table is the smaller the more there are; each has its own files.
    """

    path: str
    schema: T.StructType
    key: str = "key"
    buckets: int = 64

    def version(self, spark: SparkSession) -> int:
        """How many updates the table has had; 0 if there is none under the path."""
        return self._newest(spark)[0]

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, list(self._newest(spark)[1].values()))

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Replace the rows of all buckets with a key in ``changes`` by ``merge(rows, changes)``; return the table."""
        spark = changes.sparkSession
        version, folders = self._newest(spark)
        touched = {row[0] for row in changes.select(self._bucket().alias("bucket")).distinct().collect()}
        merged = merge(self._read(spark, [folders[b] for b in touched if b in folders]), changes)
        target = f"{self.path.rstrip('/')}/data/{uuid.uuid4().hex}"
        rows = merged.select(*self.schema.fieldNames(), self._bucket().alias("bucket"))
        rows.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(target)
        filled = spark.read.schema(T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(target)
        new = {row[0]: f"{target}/bucket={row[0]}" for row in filled.select("bucket").distinct().collect()}
        kept = {bucket: folder for bucket, folder in folders.items() if bucket not in touched}
        listed = spark.createDataFrame([({**kept, **new},)], T.StructType(LIST_SCHEMA.fields[:1]))
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self._lists()}/version={version + 1}")
        return self.read(spark)

    def _bucket(self):
        return F.pmod(F.hash(self.key), F.lit(self.buckets))

    def _lists(self) -> str:
        return f"{self.path.rstrip('/')}/versions"

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*sorted(folders)) if folders else spark.createDataFrame([], self.schema)

    def _newest(self, spark: SparkSession) -> tuple[int, dict[int, str]]:
        try:
            newest = spark.read.schema(LIST_SCHEMA).parquet(self._lists()).agg(F.max_by("folders", "version"), F.max("version")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        return newest[1] or 0, newest[0] or {}
