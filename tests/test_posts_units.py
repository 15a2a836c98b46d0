"""Hashtags, windows, ranks and sentiment on small hand-built rows."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.operators import sentiment as se
from tidepool.operators import social as so
from tidepool.operators import windows
from tidepool.operators.ranking import global_rank
from tidepool.operators.windows import step_counts
from tidepool.sources.tables import POSTS

T0 = datetime(2026, 3, 2, 9, 0, 0, tzinfo=timezone.utc)


def posts(spark, texts, step=timedelta(seconds=0)):
    rows = [(i + 1, T0, T0 + i * step, t, None, None, [], 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, POSTS)


def test_hashtag_tokens_as_written(spark):
    got = [r.tag for r in so.hashtag_tokens(posts(spark, ["#a #A #a, # x#y #a", "#a\n#b  #c"])).collect()]
    assert sorted(got[:5]) == sorted(["#a", "#A", "#a,", "#", "#a"])
    assert got[5:] == ["#a\n#b", "#c"]


def test_trending_ties_break_by_tag(spark):
    texts = [" ".join(f"#t{i:02d}" for i in range(11))]
    counts = so.window_tag_counts(so.hashtag_tokens(posts(spark, texts)))
    top = so.trending_tags(counts).where(F.col("window_start") == F.lit(T0)).orderBy("rank").collect()
    assert [r.tag for r in top] == [f"#t{i:02d}" for i in range(10)]
    assert [r.rank for r in top] == list(range(1, 11))


def test_rare_tags_cost_no_ranking_where_others_stay_ahead(spark):
    # Four tags in every post, and a new rare one each second.
    texts = [f"#d #a #c #b #a #rare{i}" + " #burst" * (i % 97 == 0) * 9 for i in range(700)]
    tokens = so.hashtag_tokens(posts(spark, texts, step=timedelta(seconds=1)))
    per_step = step_counts(tokens, "received_at", "tag", "1 second")
    brute = so.trending_tags(so.window_tag_counts(tokens), 3)
    assert sorted(so.trending_tags_per_step(per_step, 3).collect()) == sorted(brute.collect())

    spans = windows.count_spans(per_step, "tag", "300 seconds", "1 second", by_block=True)
    parts = windows._cut_to_parts(spans, "300 seconds", "1 second")
    ranked = windows._contenders(parts, "tag", "300 seconds", "1 second", 3)
    assert ranked.count() < parts.count() / 4


def test_window_counts_match_spark_windows(spark):
    texts = ["#a #b", "#a", "#b #b", "#c", "#a"]
    tokens = so.hashtag_tokens(posts(spark, texts, step=timedelta(seconds=70)))
    ours = so.window_tag_counts(tokens, "300 seconds", "60 seconds")
    brute = (tokens.groupBy(F.window("received_at", "300 seconds", "60 seconds").alias("w"), "tag")
             .agg(F.count(F.lit(1)).alias("n"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "n"))
    assert sorted(ours.collect()) == sorted(brute.collect())
    assert ours.where("n <= 0").count() == 0


def test_only_the_high_counts_of_a_tag_are_ranked(spark):
    end = windows._part_seconds("300 seconds", "1 second") - 1
    spans = [(0, 0, tag, 0, end, 3) for tag in ("#a", "#b", "#c")] + [(0, 0, "#d", 0, 9, 5), (0, 0, "#d", 10, end, 1)]
    spans = spark.createDataFrame(spans, "block long, part long, tag string, first long, last long, n long")
    kept = windows._contenders(spans, "tag", "300 seconds", "1 second", 3)
    assert {tuple(r) for r in kept.select("tag", "n").collect()} == {("#a", 3), ("#b", 3), ("#c", 3), ("#d", 5)}


def test_global_rank_matches_single_partition_rank(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("n"), F.col("id").cast("string").alias("tag"))
    ours = global_rank(df, [F.desc("n"), F.asc("tag")], partitions=7)
    brute = df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("tag"))))
    assert sorted(ours.collect()) == sorted(brute.collect())


def test_posts_with_tags(spark):
    df = posts(spark, ["#BigData #Food", "#bigdata #food,", "#food#bigdata", "#food x #bigdata"])
    assert sorted(r.post_id for r in so.posts_with_tags(df).collect()) == [1, 4]


def test_sentences_and_lengths(spark):
    df = posts(spark, ["Good day. Bad!! #x", "", "   ", "Ünïcode ok?\n\tNext..."])
    got = {(r.post_id, r.position): (r.sentence, r.length) for r in se.split_sentences(df).collect()}
    assert got == {(1, 0): ("Good day.", 9), (1, 1): ("Bad!!", 5), (1, 2): ("#x", 2),
                   (4, 0): ("Ünïcode ok?", 11), (4, 1): ("Next...", 7)}


def test_lexicon_scores(spark):
    lexicon = spark.createDataFrame([("good", 2), ("bad", -2), ("great", 1), ("brûlée", 3)],
                                    "token string, weight int")
    df = posts(spark, ["Good, bad, great.", "BRÛLÉE brûlée!", "nothing here"])
    got = {r.post_id: r.score for r in se.score_sentences(se.split_sentences(df), lexicon).collect()}
    assert got == {1: 3, 2: 4, 3: 2}


def test_rollups_and_labels(spark):
    scores = spark.createDataFrame([
        (1, 0, 10, 1), (1, 1, 30, 3), (2, 0, 10, 4), (2, 1, 10, 2), (3, 0, 30, 0), (3, 1, 10, 1),
        (5, 0, 0, 3), (5, 1, 0, 1)], "post_id long, position int, length int, score int")
    ids = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5]], "post_id long")
    rows = {r.post_id: r for r in se.with_rollups(ids, se.sentence_rollups(scores))
            .withColumn("label", se.sentiment_label(F.col("weighted_score"))).collect()}
    assert (rows[1].main_score, rows[1].mean_score, rows[1].weighted_score, rows[1].label) == (3, 2.0, 2.5, "NEUTRAL")
    assert (rows[2].main_score, rows[2].mean_score, rows[2].weighted_score, rows[2].label) == (4, 3.0, 3.0, "POSITIVE")
    assert (rows[3].main_score, rows[3].weighted_score, rows[3].label) == (0, 0.25, "VERY_NEGATIVE")
    assert (rows[4].main_score, rows[4].mean_score, rows[4].weighted_score, rows[4].label) == (-1, -1.0, -1.0, "NOT_UNDERSTOOD")
    assert rows[5].main_score == 0 and rows[5].weighted_score != rows[5].weighted_score
    assert rows[5].label == "NOT_UNDERSTOOD"


def test_label_boundaries(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 4, 5, 0.5, 4.99]] + [(float("nan"),)], "s double")
    got = [r.l for r in df.select(se.sentiment_label(F.col("s")).alias("l")).collect()]
    assert got == ["NOT_UNDERSTOOD", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE",
                   "NOT_UNDERSTOOD", "VERY_NEGATIVE", "VERY_POSITIVE", "NOT_UNDERSTOOD"]


def test_tag_count_spans_follow_entries_and_exits(spark):
    at = lambda second: T0 + timedelta(seconds=second)
    tokens = spark.createDataFrame([("#a", at(300.5)), ("#a", at(360.2)), ("#b", at(0)), ("#b", at(300)), ("#b", at(301))],
                                   "tag string, received_at timestamp")
    since = lambda name: F.unix_seconds(name) - int(T0.timestamp())
    spans = {tuple(r) for r in so.tag_count_spans(tokens).select("tag", since("first_start"), since("last_start"), "n").collect()}
    assert spans == {("#a", 1, 60, 1), ("#a", 61, 300, 2), ("#a", 301, 360, 1),
                     ("#b", -299, 1, 1), ("#b", 2, 300, 2), ("#b", 301, 301, 1)}
