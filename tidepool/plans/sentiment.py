"""Sentiment jobs over social posts.

Sentence classes come from the given per-sentence scores table or, for the
end-to-end jobs, from the word-weight lexicon.  The ``*_SQL`` constants
state the results in plain SQL (DuckDB dialect) and are used to check them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.numbers import decimal_text
from tidepool.functions.time import iso_instant
from tidepool.operators import learned_sentiment as learned
from tidepool.operators import sentiment as se
from tidepool.session import new_run_dir, use_utc
from tidepool.sinks import table_sink
from tidepool.sources.tables import read_table


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "posts")


def _scored_posts(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct post with roll-ups of the given sentence scores."""
    posts = se.distinct_posts(_posts(spark, data_dir), ("post_id", *keep))
    rollups = se.sentence_rollups(read_table(spark, data_dir, "sentence_scores"))
    return se.with_rollups(posts, rollups)


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences of each distinct post, in order, with lengths in code points."""
    return se.split_sentences(se.distinct_posts(_posts(spark, data_dir)))


def score_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon class 0..4 for every sentence of every distinct post."""
    sentences = se.split_sentences(se.distinct_posts(_posts(spark, data_dir)))
    return se.score_sentences(sentences, read_table(spark, data_dir, "word_weights"))


def main_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of each post's longest sentence; -1 without sentences."""
    return _scored_posts(spark, data_dir).select("post_id", "main_score")


def mean_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean class of each post's sentences; -1 without sentences."""
    return _scored_posts(spark, data_dir).select("post_id", "mean_score")


def weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-weighted mean class of each post's sentences; -1 without."""
    return _scored_posts(spark, data_dir).select("post_id", "weighted_score")


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band name of each post's weighted score."""
    scored = _scored_posts(spark, data_dir)
    return scored.select("post_id", "weighted_score",
                         se.sentiment_label(F.col("weighted_score")).alias("label"))


def detect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end label of each distinct post from its text and the lexicon."""
    posts = se.distinct_posts(_posts(spark, data_dir))
    return se.detect_sentiment(posts, read_table(spark, data_dir, "word_weights"))


def enrich(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Flatten delivered posts to author, time, location, text, hashtags,
    retweets and sentiment label.  Labels are computed once per post_id and
    joined back, so a repeated delivery keeps its own row."""
    labels = se.detect_sentiment(se.distinct_posts(posts), lexicon)
    geo = F.col("geo")
    location = F.when(geo.isNotNull() & geo["latitude"].isNotNull() & geo["longitude"].isNotNull(),
                      F.concat(decimal_text(geo["latitude"]), F.lit(","),
                               decimal_text(geo["longitude"])))
    flat = posts.select(
        "post_id",
        F.col("user.screen_name").alias("user"),
        iso_instant(F.col("created_at")).alias("created_at"),
        location.alias("location"),
        "text",
        F.transform("hashtags", lambda e: e["text"]).alias("hashtags"),
        F.col("retweet_count").alias("retweet"))
    return flat.join(labels.select("post_id", F.col("label").alias("sentiment")), "post_id", "left")


def enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered post flattened, with its sentiment label."""
    return enrich(_posts(spark, data_dir), read_table(spark, data_dir, "word_weights"))


def daily_sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC day and sentiment label (each post_id once)."""
    scored = _scored_posts(spark, data_dir, keep=("created_at",))
    labelled = scored.select(F.to_date("created_at").alias("day"),
                             se.sentiment_label(F.col("weighted_score")).alias("label"))
    return labelled.groupBy("day", "label").agg(F.count(F.lit(1)).alias("posts"))


def tag_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per lower-cased hashtag, UTC day and sentiment label."""
    from tidepool.operators.social import lower_tags_by_day
    scored = _scored_posts(spark, data_dir)
    labels = scored.select("post_id", se.sentiment_label(F.col("weighted_score")).alias("label"))
    tagged = lower_tags_by_day(_posts(spark, data_dir)).select("tag", "day", "post_id").distinct()
    return (tagged.join(labels, "post_id")
            .groupBy("tag", "day", "label").agg(F.count(F.lit(1)).alias("posts")))


def learned_sentence_scores(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """A class for every sentence, learned from the given scores of other posts.

    A model of all given scores is saved under ``model_path``, if there are
    any; ``learned_sentiment.score_with`` scores the sentences of new posts with it.
    """
    posts = se.distinct_posts(_posts(spark, data_dir))
    labelled = learned.labelled_sentences(se.split_sentences(posts), read_table(spark, data_dir, "sentence_scores"))
    labelled = table_sink(labelled, new_run_dir(spark, "labelled_sentences"))
    model = learned.train_sentence_model(labelled)
    if model is not None:
        model.save(model_path or new_run_dir(spark, "sentence_model"))
    return learned.score_unseen(labelled).select("post_id", "position", "length", "score")


def sentiment_review_sheet(spark: SparkSession, data_dir: str, n: int = 200, seed: int = 17) -> DataFrame:
    """Equally many random posts of each sentiment label, for people to check."""
    return se.review_sheet(read_table(spark, data_dir, "posts"), detect_sentiment(spark, data_dir), n, seed)


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect) over the raw tables.

SENTENCES_CTE = r"""
WITH distinct_posts AS (
  SELECT DISTINCT ON (post_id) * FROM posts),
pieces AS (
  SELECT post_id, list_filter(
           list_transform(regexp_extract_all(text, '[^.!?]*[.!?]+|[^.!?]+'),
                          lambda x: regexp_replace(x, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')),
           lambda x: x <> '') AS arr
  FROM distinct_posts),
sentences AS (
  SELECT post_id, CAST(unnest(generate_series(0, len(arr) - 1)) AS INTEGER) AS position,
         unnest(arr) AS sentence
  FROM pieces WHERE len(arr) > 0),
tokens AS (
  SELECT post_id, position, lower(unnest(regexp_extract_all(sentence, '\p{L}+'))) AS token
  FROM sentences),
token_sums AS (
  SELECT t.post_id, t.position, sum(w.weight) AS wsum
  FROM tokens t JOIN word_weights w ON w.token = t.token GROUP BY ALL),
lexicon_scores AS (
  SELECT s.post_id, s.position, CAST(length(s.sentence) AS INTEGER) AS length,
         CAST(least(greatest(2 + coalesce(ts.wsum, 0), 0), 4) AS INTEGER) AS score
  FROM sentences s LEFT JOIN token_sums ts USING (post_id, position))
"""

_ROLLUPS = """
rollups AS (
  SELECT post_id, count(*) AS c,
         arg_max(score, CAST(length AS BIGINT) * 100000000 - position) FILTER (WHERE length > 0) AS main,
         avg(score) AS mean,
         CAST(sum(score * length) AS DOUBLE) / nullif(sum(length), 0) AS w
  FROM {scores} GROUP BY post_id),
scored AS (
  SELECT p.post_id,
         CAST(CASE WHEN r.c IS NULL THEN -1 ELSE coalesce(r.main, 0) END AS INTEGER) AS main_score,
         CASE WHEN r.c IS NULL THEN -1.0 ELSE r.mean END AS mean_score,
         CASE WHEN r.c IS NULL THEN -1.0 WHEN r.w IS NULL THEN 'NaN'::DOUBLE ELSE r.w END
           AS weighted_score
  FROM (SELECT DISTINCT post_id FROM posts) p LEFT JOIN rollups r USING (post_id)),
labelled AS (
  SELECT *, CASE WHEN isnan(weighted_score) OR weighted_score <= 0 THEN 'NOT_UNDERSTOOD'
                 WHEN weighted_score < 1 THEN 'VERY_NEGATIVE'
                 WHEN weighted_score < 2 THEN 'NEGATIVE'
                 WHEN weighted_score < 3 THEN 'NEUTRAL'
                 WHEN weighted_score < 4 THEN 'POSITIVE'
                 WHEN weighted_score < 5 THEN 'VERY_POSITIVE'
                 ELSE 'NOT_UNDERSTOOD' END AS label
  FROM scored)
"""

GIVEN_SCORES_CTE = "WITH" + _ROLLUPS.format(scores="sentence_scores")
LEXICON_SCORES_CTE = SENTENCES_CTE + "," + _ROLLUPS.format(scores="lexicon_scores")

SPLIT_SENTENCES_SQL = SENTENCES_CTE + """
SELECT post_id, position, sentence, CAST(length(sentence) AS INTEGER) AS length FROM sentences"""

SCORE_SENTENCES_SQL = SENTENCES_CTE + """
SELECT post_id, position, length, score FROM lexicon_scores"""

MAIN_SENTIMENT_SQL = GIVEN_SCORES_CTE + "SELECT post_id, main_score FROM scored"
MEAN_SENTIMENT_SQL = GIVEN_SCORES_CTE + "SELECT post_id, mean_score FROM scored"
WEIGHTED_SENTIMENT_SQL = GIVEN_SCORES_CTE + "SELECT post_id, weighted_score FROM scored"
SENTIMENT_LABEL_SQL = GIVEN_SCORES_CTE + "SELECT post_id, weighted_score, label FROM labelled"
DETECT_SENTIMENT_SQL = LEXICON_SCORES_CTE + "SELECT post_id, weighted_score, label FROM labelled"

DAILY_SENTIMENT_MIX_SQL = GIVEN_SCORES_CTE + """,
days AS (SELECT DISTINCT ON (post_id) post_id, CAST(timezone('UTC', created_at) AS DATE) AS day
         FROM posts)
SELECT d.day, l.label, count(*) AS posts FROM labelled l JOIN days d USING (post_id) GROUP BY ALL"""

TAG_SENTIMENT_DAILY_SQL = GIVEN_SCORES_CTE + """,
tags AS (
  SELECT DISTINCT post_id, CAST(timezone('UTC', created_at) AS DATE) AS day, lower(tag) AS tag
  FROM (SELECT post_id, created_at, unnest(string_split(text, ' ')) AS tag FROM posts)
  WHERE starts_with(tag, '#'))
SELECT t.tag, t.day, l.label, count(*) AS posts
FROM tags t JOIN labelled l USING (post_id) GROUP BY ALL"""

ENRICH_POSTS_SQL = LEXICON_SCORES_CTE + """
SELECT p.post_id, p.user.screen_name AS user,
       strftime(timezone('UTC', p.created_at), '%Y-%m-%dT%H:%M:%SZ') AS created_at,
       CASE WHEN p.geo.latitude IS NOT NULL AND p.geo.longitude IS NOT NULL
            THEN CAST(p.geo.latitude AS VARCHAR) || ',' || CAST(p.geo.longitude AS VARCHAR) END
         AS location,
       p.text, list_transform(p.hashtags, lambda e: e.text) AS hashtags,
       p.retweet_count AS retweet, l.label AS sentiment
FROM posts p LEFT JOIN labelled l USING (post_id)"""
