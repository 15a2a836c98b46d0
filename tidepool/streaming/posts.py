"""Streaming post jobs: enriched posts with sentiment, and trending hashtags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool import sinks
from tidepool.operators import social as so
from tidepool.operators.windows import blocks_of, count_spans, spans_to_windows, step_counts, top_spans
from tidepool.plans.sentiment import enrich
from tidepool.session import new_run_dir, use_utc
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming.runner import MERGE_EVERY, each_batch, merge_batches, read_batches, read_merged, start

ENRICHED_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("user", T.StringType()),
    T.StructField("created_at", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("retweet", T.IntegerType()), T.StructField("sentiment", T.StringType()),
])

STEP_COUNT_SCHEMA = T.StructType([
    T.StructField("step_start", T.TimestampType()), T.StructField("tag", T.StringType()),
    T.StructField("n", T.LongType()),
])


# Ranks that hold for all windows starting from ``first`` to ``last``, in seconds since 1970.
TOP_SCHEMA = T.StructType([
    T.StructField("block", T.LongType()), T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
    T.StructField("tag", T.StringType()), T.StructField("n", T.LongType()), T.StructField("rank", T.IntegerType()),
])


def post_sentiment_stream(posts: DataFrame, lexicon: DataFrame, output: str, checkpoint: str,
                          required_tags: tuple[str, ...] | None = None, trigger: str | None = None):
    """Flatten each batch of posts with its sentiment label and append the
    rows as JSON lines, one folder per batch.  ``required_tags`` keeps only
    posts carrying all of those tags."""
    lexicon = lexicon.select("token", "weight")

    def batch(df: DataFrame, batch_id: int) -> None:
        if required_tags:
            df = so.posts_with_tags(df, required_tags)
        sinks.write_batch(enrich(df, lexicon), output, batch_id, fmt="json")
    return start(posts.writeStream.foreachBatch(each_batch(batch)), checkpoint, trigger)


def trending_tags_stream(posts: DataFrame, output: str, top: str, checkpoint: str,
                         length: str = "300 seconds", slide: str = "1 second", k: int = 10,
                         preview_rows: int = 0, merge_every: int = MERGE_EVERY, trigger: str | None = None):
    """Hashtag counts per slide step of every batch, and the top tags as they stand.

    Each batch writes its own counts per (step, tag) to ``output``; a step's
    count is the sum over all batches, so posts count in whatever order they
    arrive.  The batch then ranks the hours of windows that it touched, and only
    those, and writes their top ``k`` tags to ``top``.  ``preview_rows`` also
    prints the top rows of the newest windows.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        sinks.write_batch(step_counts(so.hashtag_tokens(df), "received_at", "tag", slide), output, batch_id)
        blocks = F.explode(blocks_of(F.col("step_start"), length, slide)).alias("block")
        touched = read_batches(spark, sinks.batch_folder(output, batch_id), STEP_COUNT_SCHEMA).select(blocks).distinct()
        steps = _sum_steps(read_merged(spark, output, STEP_COUNT_SCHEMA))
        spans = count_spans(steps, "tag", length, slide, by_block=True).join(touched, "block", "left_semi")
        sinks.write_batch(top_spans(spans, "tag", length, slide, k).select(TOP_SCHEMA.fieldNames()), top, batch_id)
        if preview_rows:
            written = spans_to_windows(read_batches(spark, sinks.batch_folder(top, batch_id), TOP_SCHEMA), length, slide)
            sinks.preview(written.drop("batch_id").orderBy(F.desc("window_start"), "rank"), preview_rows)
        merge_batches(spark, output, STEP_COUNT_SCHEMA, batch_id, merge_every, _sum_steps)
    return start(posts.writeStream.foreachBatch(each_batch(batch)), checkpoint, trigger)


def _sum_steps(steps: DataFrame) -> DataFrame:
    return steps.groupBy("step_start", "tag").agg(F.sum("n").alias("n"))


def read_trending_tags(spark: SparkSession, top: str, length: str = "300 seconds", slide: str = "1 second") -> DataFrame:
    """Top tags of every sliding window: for each hour, what the last batch to touch it wrote."""
    written = read_batches(spark, top, TOP_SCHEMA)
    newest = written.groupBy("block").agg(F.max("batch_id").alias("batch_id"))
    spans = written.join(newest, ["block", "batch_id"], "left_semi").drop("batch_id")
    return spans_to_windows(spans, length, slide).select("window_start", "window_end", "rank", "tag", "n")


def run_post_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the delivered posts through the sentiment stream."""
    use_utc(spark)
    root = new_run_dir(spark, "post_sentiment_stream")
    post_sentiment_stream(stream_table(spark, data_dir, "posts"),
                          read_table(spark, data_dir, "word_weights"),
                          f"{root}/output", f"{root}/checkpoint")
    return read_batches(spark, f"{root}/output", ENRICHED_SCHEMA, fmt="json").drop("batch_id")


def run_trending_tags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the delivered posts through the trending-tags stream."""
    use_utc(spark)
    root = new_run_dir(spark, "trending_tags_stream")
    trending_tags_stream(stream_table(spark, data_dir, "posts"), f"{root}/output",
                         f"{root}/top", f"{root}/checkpoint", preview_rows=10)
    return read_trending_tags(spark, f"{root}/top")
