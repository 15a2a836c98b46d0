"""Message-topic jobs over records in the row shape of a topic reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import topics as tp
from tidepool.sources.tables import read_table


def message_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value of every record decoded as UTF-8 text."""
    return tp.message_values(read_table(spark, data_dir, "topic_records"))
