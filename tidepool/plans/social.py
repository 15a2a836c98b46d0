"""Hashtag jobs over social posts.

The ``*_SQL`` constants state the results in plain SQL (DuckDB dialect)
over the raw tables and are used to check the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import social as so
from tidepool.operators.sentiment import distinct_posts, sentence_rollups
from tidepool.operators.windows import step_counts
from tidepool.session import new_run_dir, use_utc
from tidepool.sinks import table_sink
from tidepool.sources.tables import read_table

WINDOW_LENGTH = "300 seconds"
WINDOW_SLIDE = "1 second"
TOP_K = 10


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "posts")


def hashtag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every '#'-token of every delivered post, exactly as written."""
    return so.hashtag_tokens(_posts(spark, data_dir))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each hashtag token over all posts."""
    return so.tag_counts(so.hashtag_tokens(_posts(spark, data_dir)))


def sorted_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hashtag tokens ranked by count, most frequent first."""
    return so.sorted_tag_counts(so.tag_counts(so.hashtag_tokens(_posts(spark, data_dir))))


def window_tag_counts(spark: SparkSession, data_dir: str, length: str = WINDOW_LENGTH,
                      slide: str = WINDOW_SLIDE) -> DataFrame:
    """Hashtag occurrences per 300-second arrival window sliding every second."""
    return so.window_tag_counts(so.hashtag_tokens(_posts(spark, data_dir)), length, slide)


def trending_tags(spark: SparkSession, data_dir: str, k: int = TOP_K, length: str = WINDOW_LENGTH,
                  slide: str = WINDOW_SLIDE) -> DataFrame:
    """The k most frequent hashtags of every window."""
    per_step = step_counts(so.hashtag_tokens(_posts(spark, data_dir)), "received_at", "tag", slide)
    return so.trending_tags_per_step(per_step, k, length, slide)


def tag_count_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rise and fall of every hashtag: spans of time in which its five-minute count stays the same."""
    return so.tag_count_spans(so.hashtag_tokens(_posts(spark, data_dir)), WINDOW_LENGTH, WINDOW_SLIDE)


def posts_with_tags(spark: SparkSession, data_dir: str,
                    required: tuple[str, ...] = so.DEFAULT_REQUIRED_TAGS) -> DataFrame:
    """Posts whose lower-cased hashtags include every required tag."""
    return so.posts_with_tags(_posts(spark, data_dir), required).select("post_id", "text")


def entity_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the delivered hashtag entities."""
    return so.entity_tag_counts(_posts(spark, data_dir))


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts (exact) and authors (approximate) per hashtag and day."""
    return so.approx_tag_reach(_posts(spark, data_dir))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags that posts carry together, and how far the two overlap."""
    return so.tag_pairs(distinct_posts(_posts(spark, data_dir), ("post_id", "hashtags")))


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each author posts: how much, how positive, how far it spreads and its main hashtag."""
    posts = distinct_posts(_posts(spark, data_dir), ("post_id", "user", "retweet_count", "hashtags"))
    return so.author_summary(posts, sentence_rollups(read_table(spark, data_dir, "sentence_scores")))


def frequent_tags_daily(spark: SparkSession, data_dir: str, share: float = 0.01, output: str | None = None) -> DataFrame:
    """Each day's most used hashtags, from summaries that are kept under ``output``."""
    days = so.lower_tags_by_day(_posts(spark, data_dir)).select("day", "tag")
    return so.frequent_tags(table_sink(so.summarise_tags(days, share), output or new_run_dir(spark, "tag_summaries")), share)


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect) over the raw tables.

TOKENS_CTE = """
WITH tokens AS (
  SELECT post_id, received_at, tag
  FROM (SELECT post_id, received_at, unnest(string_split(text, ' ')) AS tag FROM posts)
  WHERE starts_with(tag, '#')),
counts AS (SELECT tag, count(*) AS n FROM tokens GROUP BY tag),
per_second AS (
  SELECT epoch_us(received_at) // 1000000 AS s, tag, count(*) AS c FROM tokens GROUP BY ALL),
window_counts AS (
  SELECT make_timestamptz((s - r.i) * 1000000) AS window_start,
         make_timestamptz((s - r.i + 300) * 1000000) AS window_end, tag, sum(c) AS n
  FROM per_second, range(300) r(i) GROUP BY ALL)
"""

HASHTAG_TOKENS_SQL = TOKENS_CTE + "SELECT post_id, received_at, tag FROM tokens"
TAG_COUNTS_SQL = TOKENS_CTE + "SELECT tag, n FROM counts"
SORTED_TAG_COUNTS_SQL = TOKENS_CTE + """
SELECT tag, n, CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank FROM counts"""
WINDOW_TAG_COUNTS_SQL = TOKENS_CTE + "SELECT window_start, window_end, tag, CAST(n AS BIGINT) AS n FROM window_counts"
TRENDING_TAGS_SQL = TOKENS_CTE + """
SELECT window_start, window_end, rank, tag, CAST(n AS BIGINT) AS n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS INTEGER)
         AS rank
  FROM window_counts)
WHERE rank <= 10"""

# A run of neighbouring windows with the same count keeps the distance between window and row number.
TAG_COUNT_SPANS_SQL = TOKENS_CTE + """
SELECT tag, min(window_start) AS first_start, max(window_start) AS last_start, CAST(n AS BIGINT) AS n
FROM (SELECT *, epoch_us(window_start) // 1000000 - row_number() OVER (PARTITION BY tag, n ORDER BY window_start) AS run
      FROM window_counts)
GROUP BY tag, n, run"""

POSTS_WITH_TAGS_SQL = """
SELECT post_id, text FROM posts
WHERE list_has_all(
  list_transform(list_filter(string_split(text, ' '), lambda t: starts_with(t, '#')), lambda t: lower(t)),
  ['#bigdata', '#food'])"""

ENTITY_TAG_COUNTS_SQL = """
SELECT tag, count(*) AS n FROM (SELECT unnest(hashtags).text AS tag FROM posts)
WHERE tag IS NOT NULL GROUP BY tag"""

ENTITY_TAGS_CTE = """
WITH once AS (SELECT DISTINCT ON (post_id) * FROM posts),
tagged AS (
  SELECT DISTINCT post_id, "user".screen_name AS author, lower(tag.text) AS tag
  FROM (SELECT post_id, "user", unnest(hashtags) AS tag FROM once)
  WHERE tag.text <> '')
"""

TAG_PAIRS_SQL = ENTITY_TAGS_CTE + """,
uses AS (SELECT tag, count(*) AS n FROM tagged GROUP BY tag),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
          FROM tagged a JOIN tagged b ON a.post_id = b.post_id AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, posts, posts / (a.n + b.n - posts) AS overlap
FROM pairs JOIN uses a ON a.tag = tag_a JOIN uses b ON b.tag = tag_b"""

AUTHOR_SUMMARY_SQL = ENTITY_TAGS_CTE + """,
scores AS (SELECT post_id, CASE WHEN sum(length) > 0 THEN sum(score * length) / sum(length) END AS score
           FROM sentence_scores GROUP BY post_id),
tops AS (SELECT DISTINCT ON (author) author, tag FROM (SELECT author, tag, count(*) AS n FROM tagged GROUP BY ALL)
         ORDER BY author, n DESC, tag)
SELECT o."user".screen_name AS author, count(*) AS posts, CAST(sum(retweet_count) AS BIGINT) AS retweets,
       avg(s.score) AS mean_sentiment, any_value(t.tag) AS top_tag
FROM once o LEFT JOIN scores s USING (post_id) LEFT JOIN tops t ON t.author = o."user".screen_name
WHERE o."user".screen_name IS NOT NULL GROUP BY 1"""
