"""Sentence-weighted sentiment of posts.

A post's text is split into sentences; each sentence gets a class from 0
(very negative) to 4 (very positive); the post's score is the mean class
weighted by sentence length, and a label names the score's band.  Sentence
classes come either from a given per-sentence table or from a word-weight
lexicon (``2 + sum of token weights``, clamped to 0..4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import letter_tokens, sentences
from tidepool.operators.ranking import top_k

NOT_UNDERSTOOD = "NOT_UNDERSTOOD"
# Label of each score band [k, k + 1), k = 0..4, lowest first.
BAND_LABELS = ["VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE"]


def distinct_posts(posts: DataFrame, columns: tuple[str, ...] = ("post_id", "text")) -> DataFrame:
    """Posts delivered more than once are identical; keep one row per post_id.

    Rows are hash-partitioned by post_id and then deduplicated on the needed
    columns; later per-sentence and per-post steps reuse that partitioning.
    """
    return posts.select(*columns).repartition("post_id").dropDuplicates()


def split_sentences(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per sentence: position from 0 in text order and its length in
    code points.  Posts without sentences give no rows."""
    exploded = posts.select("post_id", *keep,
                            F.posexplode(sentences(F.col("text"))).alias("position", "sentence"))
    return exploded.select("post_id", *keep, F.col("position").cast("int").alias("position"),
                           "sentence", F.length("sentence").cast("int").alias("length"))


def score_sentences(sentence_rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Class 0..4 per sentence from a token-weight lexicon.

    Tokens are joined to the lexicon (broadcast by the adaptive planner when
    small) and summed per sentence; a sentence's tokens sit in one partition,
    so the partial sum leaves one row per sentence before the shuffle.
    """
    tokens = sentence_rows.select(
        "post_id", "position", "length",
        F.explode_outer(letter_tokens(F.col("sentence"))).alias("token"))
    weighted = tokens.join(lexicon.select("token", "weight"), "token", "left")
    summed = (weighted.groupBy("post_id", "position", "length")
              .agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("_sum")))
    return summed.select("post_id", "position", "length", clamp_class(F.col("_sum")).alias("score"))


def clamp_class(weight_sum: Column) -> Column:
    return F.least(F.greatest(F.lit(2) + weight_sum, F.lit(0)), F.lit(4)).cast("int")


def sentence_rollups(scores: DataFrame) -> DataFrame:
    """Per post: main class (longest sentence, first on ties, never a
    zero-length one), plain mean and length-weighted mean of classes."""
    main = F.max_by(F.col("score"), F.when(F.col("length") > 0,
                                           F.struct(F.col("length"), -F.col("position"))))
    return (scores.groupBy("post_id")
            .agg(F.coalesce(main, F.lit(0)).alias("main_score"),
                 F.avg("score").alias("mean_score"),
                 F.try_divide(F.sum(F.col("score") * F.col("length")).cast("double"),
                              F.sum("length").cast("double")).alias("weighted_score"),
                 F.count(F.lit(1)).alias("sentences")))


def with_rollups(post_ids: DataFrame, rollups: DataFrame) -> DataFrame:
    """Attach roll-ups to every post; posts without sentences get -1.

    A post whose lengths sum to 0 has a NaN weighted score.
    """
    joined = post_ids.join(rollups, "post_id", "left")
    has = F.col("sentences").isNotNull()
    return joined.select(
        *post_ids.columns,
        F.when(has, F.col("main_score")).otherwise(F.lit(-1)).cast("int").alias("main_score"),
        F.when(has, F.col("mean_score")).otherwise(F.lit(-1.0)).alias("mean_score"),
        F.when(has, F.coalesce(F.col("weighted_score"), F.lit(float("nan"))))
        .otherwise(F.lit(-1.0)).alias("weighted_score"))


def sentiment_label(score: Column) -> Column:
    """Name of a weighted score's band; at most 0, 5 and above, and NaN are
    not understood."""
    label = F.when(F.isnan(score) | score.isNull() | (score <= 0), F.lit(NOT_UNDERSTOOD))
    for k, name in enumerate(BAND_LABELS):
        label = label.when(score < k + 1, F.lit(name))
    return label.otherwise(F.lit(NOT_UNDERSTOOD))


def detect_sentiment(posts: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label each post end to end: sentences, lexicon classes, length-weighted
    mean, band name.  ``posts`` must hold one row per post_id.

    Sentences are exploded with an outer generator, so a post without
    sentences stays as one empty row and no join back to the posts is
    needed; once posts are partitioned by post_id, the per-sentence and
    per-post sums run without another shuffle.
    """
    sent = posts.select("post_id", *keep,
                        F.posexplode_outer(sentences(F.col("text"))).alias("position", "sentence"))
    tokens = sent.select("post_id", *keep, F.col("position").cast("int").alias("position"),
                         F.length("sentence").cast("int").alias("length"),
                         F.explode_outer(letter_tokens(F.col("sentence"))).alias("token"))
    weighted = tokens.join(lexicon.select("token", "weight"), "token", "left")
    per_sentence = (weighted.groupBy("post_id", *keep, "position", "length")
                    .agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("_sum"))
                    .withColumn("score", F.when(F.col("position").isNotNull(),
                                                clamp_class(F.col("_sum")))))
    per_post = per_sentence.groupBy("post_id", *keep).agg(
        F.count("position").alias("_n"),
        F.try_divide(F.sum(F.col("score") * F.col("length")).cast("double"),
                     F.sum(F.when(F.col("position").isNotNull(), F.col("length"))).cast("double"))
        .alias("_w"))
    score = (F.when(F.col("_n") == 0, F.lit(-1.0))
             .otherwise(F.coalesce(F.col("_w"), F.lit(float("nan")))))
    return per_post.select("post_id", *keep, score.alias("weighted_score"),
                           sentiment_label(score).alias("label"))


def review_sheet(posts: DataFrame, labels: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` random posts of each label, or all where there are no more.

    A hash of the id and the seed puts the posts in random order, and the first
    of each label are drawn.  Spark cuts every task's rows to ``n`` per label
    before they move, so the draw doesn't depend on how the table is divided.
    """
    order = [F.xxhash64(F.lit(seed), "post_id"), F.col("post_id")]
    drawn = top_k(labels.select("post_id", "label"), ["label"], order, n).drop("rank")
    return posts.select("post_id", "text").join(drawn, "post_id").dropDuplicates(["post_id"]).select("post_id", "label", "text")
