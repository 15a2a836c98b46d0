"""Prepare the ``documents`` table for training a language model, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import decontamination, language_id, mixing, sharding, simhash
from tidepool.llm.tables import saved


def identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter; mixtures of languages stay."""
    return language_id.keep_identified(docs, language_id.train_languages(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, width=3, max_distance=3)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return decontamination.drop_leaking(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of every source, some twice, to meet the sources' target weights."""
    return mixing.mix_documents(docs)


def balanced_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the rows to eight shards of near equal bytes, with the shard number as last column."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return sharding.shard_rows(docs, sharding.text_order_key(), size, 8)


STAGES = [
    ("language identification", identified_languages),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("source mixing", mixed_sources),
    ("sharding", balanced_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet`` and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
