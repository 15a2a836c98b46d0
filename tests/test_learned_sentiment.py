"""Learned sentence classes agree with given ones that the model has not seen."""

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tidepool.operators import learned_sentiment as learned
from tidepool.operators import sentiment as se
from tidepool.plans import sentiment
from tidepool.sources.tables import read_table


def test_better_than_the_commonest_class(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.1")
    path = os.path.join(scratch, "model")
    scored = sentiment.learned_sentence_scores(spark, folder, path)
    sentences = sentiment.split_sentences(spark, folder)
    assert scored.count() == sentences.count()
    both = scored.join(read_table(spark, folder, "sentence_scores").withColumnRenamed("score", "label"), ["post_id", "position", "length"])
    right, rows = both.select(F.avg((F.col("score") == F.col("label")).cast("int")), F.count("*")).first()
    commonest = both.groupBy("label").count().agg(F.max("count")).first()[0] / rows
    assert rows >= 10_000 and right >= commonest + 0.05
    again = learned.score_with(sentences.limit(50), PipelineModel.load(path))
    assert again.where("score between 0 and 4").count() == 50


def test_without_labels_all_are_neutral(spark):
    posts = spark.createDataFrame([(1, "Good day. Bad!"), (2, "...")], "post_id long, text string")
    none = spark.createDataFrame([], "post_id long, position int, length int, score int")
    labelled = learned.labelled_sentences(se.split_sentences(posts), none)
    assert [row.score for row in learned.score_unseen(labelled).collect()] == [2] * labelled.count()


def test_few_labels(spark):
    posts = spark.createDataFrame([(i, "so good" if i % 2 else "so bad") for i in range(40)] + [(99, "")], "post_id long, text string")
    given = se.split_sentences(posts).select("post_id", "position", "length", F.when(F.col("post_id") % 2 == 1, 4).otherwise(0).alias("score"))
    rows = learned.score_unseen(learned.labelled_sentences(se.split_sentences(posts), given)).collect()
    assert len(rows) == 40 and all(row.score == row.label for row in rows)
