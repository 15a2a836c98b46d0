"""Streams over a landing folder: two landings with a restart between them
give the batch result, with nothing lost or counted twice."""

import os

from pyspark.sql import functions as F
from tidepool.operators import social as so
from tidepool.sinks import write_batch
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming import posts as ps
from tidepool.streaming.runner import merge_batches, read_merged


def land(df, landing, name, part):
    df.coalesce(1).write.parquet(os.path.join(landing, f"_tmp_{name}_{part}"))
    folder = os.path.join(landing, f"_tmp_{name}_{part}")
    data = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
    os.link(os.path.join(folder, data), os.path.join(landing, f"{name}_{part}.parquet"))


def test_trending_tags_stream_resumes(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    source = read_table(spark, folder, "posts")
    cut = source.select(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    land(source.where(F.col("received_at") <= F.lit(cut)), landing, "posts", 1)
    ps.trending_tags_stream(stream_table(spark, landing, "posts"), out, os.path.join(scratch, "top"), ckpt)
    land(source.where(F.col("received_at") > F.lit(cut)), landing, "posts", 2)
    ps.trending_tags_stream(stream_table(spark, landing, "posts"), out, os.path.join(scratch, "top"), ckpt)
    got = ps.read_trending_tags(spark, os.path.join(scratch, "top"))
    want = so.trending_tags(so.window_tag_counts(so.hashtag_tokens(source)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_trending_tags_late_posts_and_live_ranks(spark, data_root, scratch):
    source = read_table(spark, os.path.join(data_root, "sf0.001"), "posts")
    cut = F.lit(source.select(F.expr("percentile_approx(received_at, 0.5)")).first()[0])
    landing = os.path.join(scratch, "landing")
    out, top, ckpt = (os.path.join(scratch, n) for n in ("out", "top", "ckpt"))
    for part, rows in ((1, source.where(F.col("received_at") > cut)), (2, source.where(F.col("received_at") <= cut))):
        rows.repartition(2).write.parquet(os.path.join(landing, f"posts_{part}.parquet"))
        ps.trending_tags_stream(stream_table(spark, landing, "posts"), out, top, ckpt, merge_every=1)
    want = so.trending_tags(so.window_tag_counts(so.hashtag_tokens(source)))
    assert sorted(ps.read_trending_tags(spark, top).collect()) == sorted(want.collect())


def test_merged_batches_replace_their_folders(spark, scratch):
    out = os.path.join(scratch, "out")
    add_up = lambda steps: steps.groupBy("step_start", "tag").agg(F.sum("n").alias("n"))
    for batch_id in range(5):
        rows = spark.range(3).select(F.timestamp_seconds("id").alias("step_start"), F.lit("#a").alias("tag"), F.lit(1).cast("long").alias("n"))
        write_batch(rows, out, batch_id)
        for _ in range(2):  # the second call stands for a replayed batch
            merge_batches(spark, out, ps.STEP_COUNT_SCHEMA, batch_id, 2, add_up)
    assert sorted(os.listdir(f"{out}-merged")) == ["batch_id=1", "batch_id=3"]
    read = read_merged(spark, out, ps.STEP_COUNT_SCHEMA)
    assert read.count() == 9 and {r.n for r in add_up(read).collect()} == {5}
