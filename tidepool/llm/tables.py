"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidepool.session import new_run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share and read it back.

    The copy cuts the lineage: a lost executor costs a re-read of the files,
    not a second run of what made them.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
