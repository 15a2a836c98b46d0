"""Text clustering: hashed character-bigram counts and k-means.

Features are raw counts of a text's overlapping two-character pieces in
1,000 hash buckets.  A bucket is Spark's ``hash`` (Murmur3, seed 42) of the
piece modulo 1,000, made non-negative, so bucketing runs in the JVM.  The
vectors feed ``pyspark.ml.clustering.KMeans``; assignment to the nearest
center is plain Spark SQL over the saved centers.  Both keep only the buckets
that a text has, so their memory doesn't depend on how many rows a task reads.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.numbers import bucket
from tidepool.functions.text import char_bigrams as _char_bigrams
from tidepool.operators.ranking import top_k
from tidepool.sources.tables import small_table

NUM_FEATURES = 1000
K = 3
MAX_ITER = 20

CENTER_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()), T.StructField("center", T.ArrayType(T.DoubleType())),
])


def char_bigrams(texts: DataFrame, id_col: str = "line_id") -> DataFrame:
    return texts.select(id_col, _char_bigrams(F.col("text")).alias("bigrams"))


def bigram_buckets(text: Column, num_features: int = NUM_FEATURES) -> Column:
    """Bucket number of every bigram of a text, in order."""
    return F.transform(_char_bigrams(text), lambda b: bucket(b, num_features))


def hashed_term_counts(texts: DataFrame, id_col: str = "line_id",
                       num_features: int = NUM_FEATURES) -> DataFrame:
    """(id, bucket, n) for every bucket a text's bigrams fall in.

    A text's pieces are adjacent in one partition, so the partial count
    leaves at most one row per (text, bucket) before the shuffle.
    """
    exploded = texts.select(id_col, F.explode(bigram_buckets(F.col("text"), num_features))
                            .alias("bucket"))
    return (exploded.groupBy(id_col, "bucket").agg(F.count(F.lit(1)).alias("n"))
            .select(id_col, F.col("bucket").cast("int").alias("bucket"), "n"))


def _bucket_counter(num_features: int):
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def count_buckets(buckets: pd.Series) -> pd.Series:
        return pd.Series([
            np.bincount(np.asarray(b, dtype=np.int64), minlength=num_features).astype(np.float64)
            if b is not None else np.zeros(num_features)
            for b in buckets
        ])
    return count_buckets


def bucket_count_array(text: Column, num_features: int = NUM_FEATURES) -> Column:
    """Dense counts of a text's hashed bigrams, as an array of doubles.

    Bucket numbers come from the JVM; a vectorised helper turns each row's
    bucket list into counts, so building vectors needs no shuffle.
    """
    return _bucket_counter(num_features)(bigram_buckets(text, num_features))


def with_features(df: DataFrame, text_col: str = "text", num_features: int = NUM_FEATURES,
                  features_col: str = "features") -> DataFrame:
    """Add the count vector of a text's hashed bigrams, sparse where most counts are 0."""
    names = F.coalesce(bigram_buckets(F.col(text_col), num_features), F.array()).cast("array<string>")
    counter = CountVectorizerModel.from_vocabulary([str(b) for b in range(num_features)], inputCol="_buckets", outputCol="_counts")
    counted = counter.transform(df.withColumn("_buckets", names))
    return VectorAssembler(inputCols=["_counts"], outputCol=features_col).transform(counted).drop("_buckets", "_counts")


def train_clusters(texts: DataFrame, k: int = K, max_iter: int = MAX_ITER, seed: int = 1,
                   num_features: int = NUM_FEATURES) -> KMeansModel:
    """Fit k-means to the hashed bigram vectors of every text.

    With fewer than ``k`` different vectors the model has a center for each.
    """
    pieces = F.xxhash64(F.array_sort(bigram_buckets(F.col("text"), num_features)))
    distinct = texts.select(pieces).distinct().limit(k).count()
    if not distinct:
        raise ValueError("there are no texts to cluster")
    if distinct == 1:
        # A fit needs two vectors; the center of the added text stays without texts.
        texts = texts.select("text").union(texts.select(F.concat("text", F.lit("\u0001\u0002"))).limit(1))
    vectors = with_features(texts.select("text"), num_features=num_features).select("features")
    vectors = vectors.persist()
    try:
        model = KMeans(k=max(2, min(k, distinct)), maxIter=max_iter, seed=seed, featuresCol="features",
                       predictionCol="cluster").fit(vectors)
    finally:
        vectors.unpersist()
    return model


def latest_model(spark: SparkSession, path: str) -> int:
    """The newest complete version of the model under ``path``; 0 for none."""
    try:
        versions = spark.read.schema("version long").option("basePath", path).parquet(f"{path}/version=*/data")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return versions.agg(F.max("version")).first()[0] or 0


def save_clusters(model: KMeansModel, path: str) -> str:
    """Store a fitted model as the newest version under ``path``.

    A version counts once it is complete, so a failed fit or write leaves the
    earlier model in place.
    """
    version = latest_model(SparkSession.active(), path) + 1
    model.save(f"{path}/version={version}")
    return path


def load_clusters(path: str) -> KMeansModel:
    """Load the newest version of the model under ``path``."""
    version = latest_model(SparkSession.active(), path)
    if not version:
        raise FileNotFoundError(f"no saved cluster model at {path}")
    return KMeansModel.load(f"{path}/version={version}")


def model_centers(model: KMeansModel, k: int = K) -> list[list[float]]:
    """The centers of a model, as plain lists (k x features numbers).

    A model of fewer than ``k`` repeats its last center.  As ties go to the
    lowest number, the repeated clusters stay empty.
    """
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    return centers + [centers[-1]] * (k - len(centers))


def centers_table(centers: list[list[float]], texts: DataFrame,
                  num_features: int = NUM_FEATURES) -> DataFrame:
    """One row per cluster: its center and how many texts are nearest to it."""
    spark = texts.sparkSession
    center_df = small_table(spark, list(enumerate(centers)), CENTER_SCHEMA)
    sizes = (assign_nearest(texts.select("text"), centers, num_features)
             .groupBy("cluster").agg(F.count(F.lit(1)).alias("size")))
    return (center_df.join(sizes, "cluster", "left")
            .select("cluster", F.coalesce("size", F.lit(0)).cast("long").alias("size"), "center"))


def _distance(buckets: Column, center: list[float]) -> Column:
    """Squared distance between a text and a center, less the text's own squared length.

    That length is the same for all centers, so each of a text's bigrams only
    has to look up its bucket in the center.
    """
    numbers = F.split(F.lit(" ".join(map(repr, center))), " ").cast("array<double>")
    shared = F.aggregate(buckets, F.lit(0.0), lambda total, b: total + F.get(numbers, b))
    return F.lit(math.fsum(x * x for x in center)) - 2 * shared


def assign_nearest(df: DataFrame, centers: list[list[float]], num_features: int = NUM_FEATURES,
                   text_col: str = "text") -> DataFrame:
    """Add ``cluster``: the center at the smallest squared Euclidean distance,
    ties to the lowest cluster number.

    The centers are model-sized (k x features numbers, independent of the
    data) and travel with the task like a model's weights.
    """
    nearest = F.array_min(F.array(*[
        F.struct(_distance(F.col("_buckets"), [float(x) for x in center]).alias("distance"), F.lit(i).alias("cluster"))
        for i, center in enumerate(centers)]))
    buckets = F.coalesce(bigram_buckets(F.col(text_col), num_features), F.array().cast("array<int>"))
    return df.withColumn("_buckets", buckets).withColumn("cluster", nearest["cluster"]).drop("_buckets")


def cluster_terms(labelled: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each cluster's texts apart from all others.

    ``labelled`` holds (text, cluster).  ``lift`` is the share of the cluster's
    texts with the word minus the share of the other texts with it.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("text"), " "), lambda w: w != ""))
    counts = labelled.select("cluster", F.explode(words).alias("word")).groupBy("cluster", "word").agg(
        F.count(F.lit(1)).alias("cluster_texts"))
    totals = counts.groupBy("word").agg(F.sum("cluster_texts").alias("all_texts"))
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.withColumn("_texts", F.sum("_size").over(Window.partitionBy(F.lit(0))))
    others = F.try_divide(F.col("all_texts") - F.col("cluster_texts"), F.col("_texts") - F.col("_size"))
    lifted = counts.join(totals, "word").join(sizes, "cluster").withColumn(
        "lift", F.col("cluster_texts") / F.col("_size") - F.coalesce(others, F.lit(0.0)))
    return top_k(lifted, ["cluster"], [F.desc("lift"), F.asc("word")], k).select(
        "cluster", "rank", "word", "lift", "cluster_texts", "all_texts")
