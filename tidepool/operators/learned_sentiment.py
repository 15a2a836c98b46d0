"""Sentence sentiment learned from given scores instead of a word list.

A naive Bayes classifier counts which words sentences of each class have.  To
score sentences that also have a given score, several models share the work:
posts are divided into folds, and each fold is scored by a model that has seen
only the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import letter_tokens

NEUTRAL = 2
# The model knows at most so many of the commonest words.
MAX_WORDS = 1 << 17


def labelled_sentences(sentences: DataFrame, scores: DataFrame) -> DataFrame:
    """Sentences with ``label``, the score given for the same post, position and length; null if there is none."""
    given = scores.select("post_id", "position", "length", F.col("score").alias("label"))
    return sentences.join(given, ["post_id", "position", "length"], "left")


def train_sentence_model(labelled: DataFrame) -> PipelineModel | None:
    """A model of ``sentence`` by ``label``; None if no sentence with a word has a label."""
    words = _with_words(labelled.where("label is not null"))
    if words.where("size(words) > 0").isEmpty():
        return None
    counts = CountVectorizer(inputCol="words", outputCol="counts", vocabSize=MAX_WORDS).fit(words)
    classes = StringIndexer(inputCol="label", outputCol="class", stringOrderType="alphabetAsc").fit(words)
    bayes = NaiveBayes(featuresCol="counts", labelCol="class", predictionCol="predicted").fit(
        counts.transform(classes.transform(words)))
    return PipelineModel([counts, bayes, IndexToString(inputCol="predicted", outputCol="predicted_label", labels=classes.labels)])


def score_with(sentences: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score``, 0 (very negative) to 4 (very positive); without a model all are neutral."""
    if model is None:
        return sentences.withColumn("score", F.lit(NEUTRAL))
    scored = model.transform(_with_words(sentences))
    return scored.select(*sentences.columns, F.col("predicted_label").cast("int").alias("score"))


def score_unseen(labelled: DataFrame, folds: int = 3) -> DataFrame:
    """Score every sentence with a model that knows no label of its post."""
    fold = F.pmod(F.xxhash64("post_id"), F.lit(folds))
    return reduce(DataFrame.unionByName, [
        score_with(labelled.where(fold == i), train_sentence_model(labelled.where(fold != i))) for i in range(folds)])


def _with_words(sentences: DataFrame) -> DataFrame:
    return sentences.withColumn("words", letter_tokens(F.col("sentence")))
