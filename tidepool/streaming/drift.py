"""Text clusters that follow what people talk about.

Chat messages are gathered by a stream.  Each finished day then moves the
saved cluster centers towards the day's messages, while earlier texts count
less and less.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool import sinks
from tidepool.operators import chat as ch
from tidepool.operators import clustering as cl
from tidepool.plans.clustering import saved_model
from tidepool.session import new_run_dir, use_utc
from tidepool.sources.tables import read_table, small_table, stream_table
from tidepool.streaming.runner import each_batch, read_batches, start

DECAY = 0.9
START = 0

MESSAGE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("text", T.StringType()),
])
STEP_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("cluster", T.IntegerType()), T.StructField("messages", T.LongType()),
    T.StructField("weight", T.DoubleType()), T.StructField("center", T.ArrayType(T.DoubleType())),
])


def gather_messages(events: DataFrame, output: str, checkpoint: str, trigger: str | None = None):
    """Append the message texts of every batch, sorted by day, so that a day is read alone."""
    def batch(df: DataFrame, batch_id: int) -> None:
        messages = ch.chat_messages(ch.classify_chat_events(df))
        sinks.write_batch(messages.select("event_id", F.to_date("received_at").alias("day"), "text").sort("day"), output, batch_id)
    return start(events.writeStream.foreachBatch(each_batch(batch)), checkpoint, trigger)


def start_steps(model_path: str, training_texts: DataFrame, steps: str) -> None:
    """Begin with the saved model's centers, each weighing as many texts as are nearest to it.

    Fails when no model is saved.
    """
    centers = cl.centers_table(cl.model_centers(cl.load_clusters(model_path)), training_texts)
    _save(training_texts.sparkSession, steps, None, [(r.cluster, 0, float(r.size), r.center) for r in centers.sort("cluster").collect()])


def move_centers(spark: SparkSession, messages: str, steps: str, before: date | None = None, decay: float = DECAY) -> None:
    """Take one step for every day with messages that has none yet, in order.

    ``before`` is the first day that is still running; without it, all days
    count as finished.  Each step is saved before the next begins, so a stopped
    run goes on where it was.  Only the days, the centers and their sums of
    1,000 numbers each come to the driver.
    """
    gathered = read_batches(spark, messages, MESSAGE_SCHEMA)
    last = _last_step(spark, steps)
    days = [r.day for r in gathered.select("day").distinct().sort("day").collect() if r.day is not None]
    state = [(r.weight, r.center) for r in _step(spark, steps, last).sort("cluster").collect()]
    for day in days:
        if day.toordinal() <= last or before and day >= before:
            continue
        today = gathered.where(F.col("day") == F.lit(day)).dropDuplicates(["event_id"])
        counts, sums = _day_sums(today, [center for _, center in state])
        moved = [(decay * w + m, c if decay * w + m == 0 else ((decay * w * np.array(c) + s) / (decay * w + m)).tolist())
                 for (w, c), m, s in zip(state, counts, sums)]
        _save(spark, steps, day, [(i, m, w, c) for i, (m, (w, c)) in enumerate(zip(counts, moved))])
        state = moved


def moved_centers(spark: SparkSession, steps: str) -> list[list[float]]:
    """The newest centers, as ``assign_nearest`` takes them to label texts."""
    return [r.center for r in _step(spark, steps, _last_step(spark, steps)).sort("cluster").collect()]


def _day_sums(messages: DataFrame, centers: list[list[float]]) -> tuple[list[int], np.ndarray]:
    """Messages nearest to each center, and the sums of their vectors."""
    labelled = cl.assign_nearest(messages.select("text"), centers)
    # The added bucket -1 counts the messages themselves.
    buckets = F.concat(F.array(F.lit(-1)), F.coalesce(cl.bigram_buckets(F.col("text")), F.array()))
    counts, sums = [0] * len(centers), np.zeros((len(centers), cl.NUM_FEATURES))
    for cluster, bucket, n in labelled.select("cluster", F.explode(buckets).alias("bucket")).groupBy("cluster", "bucket").count().collect():
        if bucket < 0:
            counts[cluster] = n
        else:
            sums[cluster, bucket] = n
    return counts, sums


def _last_step(spark: SparkSession, steps: str) -> int:
    last = read_batches(spark, steps, STEP_SCHEMA).agg(F.max("batch_id")).first()[0]
    if last is None:
        raise FileNotFoundError(f"no starting centers at {steps}")
    return last


def _step(spark: SparkSession, steps: str, number: int) -> DataFrame:
    return read_batches(spark, steps, STEP_SCHEMA).where(F.col("batch_id") == number)


def _save(spark: SparkSession, steps: str, day: date | None, clusters: list[tuple]) -> None:
    rows = small_table(spark, [(day, *cluster) for cluster in clusters], STEP_SCHEMA)
    sinks.write_batch(rows.coalesce(1), steps, day.toordinal() if day else START)


def run_drifting_chat_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the saved text clusters with each day's chat messages; one row per day and cluster."""
    use_utc(spark)
    root = new_run_dir(spark, "drifting_chat_clusters")
    start_steps(saved_model(spark, data_dir), read_table(spark, data_dir, "training_texts"), f"{root}/steps")
    gather_messages(stream_table(spark, data_dir, "chat_events"), f"{root}/messages", f"{root}/checkpoint")
    move_centers(spark, f"{root}/messages", f"{root}/steps")
    return read_batches(spark, f"{root}/steps", STEP_SCHEMA).drop("batch_id")
