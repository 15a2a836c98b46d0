"""Text-clustering jobs: featurize the training corpus, fit, save, load, assign."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import clustering as cl
from tidepool.session import work_root
from tidepool.sources.tables import read_table, small_table

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 7


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_texts")


def char_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping two-character pieces of every training text."""
    return cl.char_bigrams(_texts(spark, data_dir))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw counts of every training text's bigrams in 1,000 hash buckets."""
    return cl.hashed_term_counts(_texts(spark, data_dir))


def model_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the model of a folder's training texts is kept unless a path is given."""
    return f"{work_root(spark)}/tidepool/text-clusters/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"


def fit_and_save(spark: SparkSession, data_dir: str, model_path: str | None = None,
                 seed: int = 1) -> str:
    """Fit k-means on the training texts and save it; return where."""
    model = cl.train_clusters(_texts(spark, data_dir), seed=seed)
    return cl.save_clusters(model, model_path or model_folder(spark, data_dir))


def saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> str:
    """Where the saved model is; one is fitted only if there is none yet."""
    path = model_path or model_folder(spark, data_dir)
    return path if cl.latest_model(spark, path) else fit_and_save(spark, data_dir, path)


def train_text_clusters(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit three clusters, save the model, and return each center with its size."""
    path = fit_and_save(spark, data_dir, model_path)
    centers = cl.model_centers(cl.load_clusters(path))
    return cl.centers_table(centers, _texts(spark, data_dir))


def train_or_load_clusters(spark: SparkSession, data_dir: str | None = None,
                           model_path: str | None = None) -> DataFrame:
    """Train and save when training data is given, else load the saved model;
    fail when given neither.  Returns the model's centers with their sizes
    over the training texts (or empty sizes when only loading)."""
    if data_dir is None and model_path is None:
        raise ValueError("give training data, a saved model location, or both")
    if data_dir is not None:
        path = fit_and_save(spark, data_dir, model_path)
        return cl.centers_table(cl.model_centers(cl.load_clusters(path)), _texts(spark, data_dir))
    centers = cl.model_centers(cl.load_clusters(model_path))
    return small_table(spark, list(enumerate(centers)), cl.CENTER_SCHEMA)


def _saved_centers(spark: SparkSession, data_dir: str, model_path: str | None) -> list[list[float]]:
    return cl.model_centers(cl.load_clusters(saved_model(spark, data_dir, model_path)))


def assign_clusters(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Nearest saved center of every training text.  Without a saved model,
    one is fitted and saved first."""
    centers = _saved_centers(spark, data_dir, model_path)
    return cl.assign_nearest(_texts(spark, data_dir), centers).select("line_id", "cluster")


def repeatable_sample(df: DataFrame, fraction: float, seed: int, key: str = "line_id") -> DataFrame:
    """Each row kept independently with probability ``fraction``, decided by a
    hash of its key and the seed, so the same seed keeps the same rows
    however the data is partitioned."""
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.where(draw < F.lit(fraction))


def sample_cluster_predictions(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                               seed: int = SAMPLE_SEED, model_path: str | None = None) -> DataFrame:
    """A repeatable sample of training texts with their predicted clusters."""
    centers = _saved_centers(spark, data_dir, model_path)
    sample = repeatable_sample(_texts(spark, data_dir), fraction, seed)
    return cl.assign_nearest(sample, centers).select("line_id", "text", "cluster")


def cluster_terms(spark: SparkSession, data_dir: str, k: int = 10, model_path: str | None = None) -> DataFrame:
    """What the texts of each saved cluster are about: the words that set them apart."""
    centers = _saved_centers(spark, data_dir, model_path)
    return cl.cluster_terms(cl.assign_nearest(_texts(spark, data_dir), centers).select("text", "cluster"), k)


# ---------------------------------------------------------------------------
# The bigram pieces in SQL (DuckDB dialect); DuckDB has no Murmur3, so the
# bucket counts are checked against their totals instead.

CHAR_BIGRAMS_SQL = """
SELECT line_id,
  CASE WHEN length(text) = 0 THEN []::VARCHAR[]
       WHEN length(text) = 1 THEN [text]
       ELSE list_transform(generate_series(1, length(text) - 1), lambda i: substring(text, i, 2)) END
    AS bigrams
FROM training_texts"""
