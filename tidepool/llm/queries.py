"""Corpus jobs over the ``documents``, ``pages`` and ``benchmark`` tables.

Each takes (spark, data_dir), reads ``<data_dir>/<table>.parquet`` and returns
a lazy DataFrame with one digest row per input row or finding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (
    conversation_tree, decontamination, language_id, line_dedup, line_quality, mixing, neural_lm, page_text, private_data,
    sharding, simhash, token_counts, whitening,
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: Column, n: int = 5) -> Column:
    """A stable fold number from 0 to n-1 for each document."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % n


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from four of five folds."""
    documents = read(spark, data_dir, "documents")
    model = language_id.train_languages(documents.where(fold(F.col("doc_id")) != 0))
    found = language_id.language_of(F.col("text"), model)
    return documents.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages", "found.shares")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), width=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, exactly or with small edits."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal whole documents to eight shards of near equal bytes; size, checksum, shard and place of each."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    sharded = sharding.shard_rows(read(spark, data_dir, "documents"), sharding.text_order_key(), size, 8)
    return sharding.number_rows(sharded).select(
        "doc_id", size.alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many of its pages."""
    return line_dedup.drop_boilerplate_lines(read(spark, data_dir, "documents"), site="source")


def weighted_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document, and into which shards."""
    sizes = mixing.word_counts(read(spark, data_dir, "documents"))
    mixed = mixing.plan_mix(sizes, weights=(5, 2, 1), share=1.5, most=2.0).apply(sizes)
    return mixed.select("row.doc_id", "row.size", "source_size", "target",
                        (F.col("row.size") * F.size("shards")).alias("taken"), "row.source", "shards")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether enough of it is content to keep it."""
    documents = read(spark, data_dir, "documents")
    model = line_quality.train_lines(documents, read(spark, data_dir, "labels"))
    return documents.select("doc_id", line_quality.quality_of(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_main_text(read(spark, data_dir, "pages"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words and subword tokens every document has."""
    return token_counts.count_document_tokens(read(spark, data_dir, "documents"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and neural log probabilities of every document, learned from four of five folds."""
    documents = read(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id")) == 1
    return neural_lm.score_texts(documents, documents.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning that conversations have, with what caching it would save and a digest of those that end there."""
    tree = conversation_tree.prefix_tree(turns, conversations)
    ends = conversation_tree.digest_of_ends(tree).withColumnRenamed("node_conv_id", "conv_id")
    return tree.nodes.join(ends, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def whitened_vectors(vectors: DataFrame) -> DataFrame:
    """The first 16 whitened components of every vector (vec_id, vector), with how exact they are."""
    model = whitening.fit_whitening(vectors.select("vector"), 16)
    return whitening.whiten(vectors, model).select(
        "vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation").select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, model.explained.tolist())), F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All personal data in every document: counts, places and a digest of the places of the four plain kinds."""
    documents = read(spark, data_dir, "documents")
    found = documents.select("doc_id", private_data.find_private_data(F.col("text")).alias("found"))
    plain = F.filter("found", lambda span: span["kind"].isin(*private_data.PLAIN_KINDS))
    return found.select("doc_id", *[
        F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
        for kind in private_data.PLAIN_KINDS], F.sha2(_places(plain), 256).alias("base_sha256"), _places(F.col("found")).alias("spans"))


def _places(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
