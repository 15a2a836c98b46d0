"""Hashtags in social posts: tokens, counts, trending tags and reach."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import hashtag_tokens as _hashtag_tokens
from tidepool.operators.ranking import global_rank, top_k
from tidepool.operators.windows import count_spans, sliding_counts, spans_to_windows, step_counts, top_spans

DEFAULT_REQUIRED_TAGS = ("#bigdata", "#food")


def hashtag_tokens(posts: DataFrame) -> DataFrame:
    """One row per space-separated token starting with '#', as written."""
    return posts.select("post_id", "received_at",
                        F.explode(_hashtag_tokens(F.col("text"))).alias("tag"))


def tag_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences per exact tag text (partial counts before the shuffle)."""
    return tokens.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def sorted_tag_counts(counts: DataFrame) -> DataFrame:
    """Every tag with its 1-based rank by count descending, then tag."""
    return global_rank(counts, [F.desc("n"), F.asc("tag")]).select(
        "tag", "n", F.col("rank").cast("int").alias("rank"))


def window_tag_counts(tokens: DataFrame, length: str = "300 seconds",
                      slide: str = "1 second") -> DataFrame:
    """Tag occurrences per sliding arrival window, only positive counts."""
    return sliding_counts(tokens, "received_at", "tag", length, slide)


def tag_count_spans(tokens: DataFrame, length: str = "300 seconds", slide: str = "1 second") -> DataFrame:
    """Each tag's windowed count as spans of window starts over which it stays the same."""
    spans = count_spans(step_counts(tokens, "received_at", "tag", slide), "tag", length, slide)
    return spans.select("tag", F.timestamp_seconds("first").alias("first_start"),
                        F.timestamp_seconds("last").alias("last_start"), "n")


def trending_tags_per_step(per_step: DataFrame, k: int = 10, length: str = "300 seconds", slide: str = "1 second") -> DataFrame:
    """As ``trending_tags``, from counts per step and without writing out all windows of all tags."""
    top = top_spans(count_spans(per_step, "tag", length, slide, by_block=True), "tag", length, slide, k)
    return spans_to_windows(top, length, slide).select("window_start", "window_end", "rank", "tag", "n")


def trending_tags(window_counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent tags of each window, ties by tag."""
    ranked = top_k(window_counts, ["window_start"], [F.desc("n"), F.asc("tag")], k)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"),
                         "tag", "n")


def posts_with_tags(posts: DataFrame, required: tuple[str, ...] = DEFAULT_REQUIRED_TAGS) -> DataFrame:
    """Posts whose lower-cased text hashtags include every required tag."""
    tags = F.transform(_hashtag_tokens(F.col("text")), lambda t: F.lower(t))
    keep = F.lit(True)
    for tag in required:
        keep = keep & F.array_contains(tags, F.lit(tag))
    return posts.where(keep)


def entity_tag_counts(posts: DataFrame) -> DataFrame:
    """Counts of the delivered hashtag entities' texts (the text is ignored)."""
    texts = F.explode(F.transform("hashtags", lambda e: e["text"])).alias("tag")
    return (posts.select(texts).where(F.col("tag").isNotNull())
            .groupBy("tag").agg(F.count(F.lit(1)).alias("n")))


def lower_tags_by_day(posts: DataFrame) -> DataFrame:
    """(post_id, tag lower-cased, UTC day) for every hashtag occurrence."""
    return posts.select(
        "post_id", F.col("user.screen_name").alias("author"),
        F.to_date("created_at").alias("day"),
        F.explode(_hashtag_tokens(F.col("text"))).alias("tag"),
    ).withColumn("tag", F.lower("tag"))


def approx_tag_reach(posts: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Exact distinct posts and approximate distinct authors per tag and day.

    Posts are made distinct per (tag, day) first, spread over all three
    keys; the second aggregation then combines counts and sketches partially
    before its shuffle, so a hot tag never lands whole in one task.  Sketches
    start small and grow with the authors they have seen.
    """
    per_post = (lower_tags_by_day(posts)
                .groupBy("tag", "day", "post_id")
                .agg(F.first("author", ignorenulls=True).alias("author")))
    return (per_post.groupBy("tag", "day")
            .agg(F.count(F.lit(1)).alias("exact_posts"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("author", sketch_bits)).alias("authors")))


def _entity_tags() -> Column:
    """The distinct hashtag entities of a post in lower case, without empty ones."""
    texts = F.transform("hashtags", lambda e: F.lower(e["text"]))
    return F.array_distinct(F.filter(texts, lambda t: t.isNotNull() & (t != "")))


def tag_pairs(posts: DataFrame) -> DataFrame:
    """Hashtag entities used together: posts with both, and their share of the posts with either.

    ``posts`` must hold one row per post_id.
    """
    tags = posts.select(F.array_sort(_entity_tags()).alias("tags"))
    uses = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    later = F.transform("tags", lambda a, i: F.transform(
        F.slice("tags", i + 2, F.size("tags")), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))))
    pairs = (tags.where(F.size("tags") > 1).select(F.inline(F.flatten(later)))
             .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts")))
    return (pairs.join(uses.toDF("tag_a", "n_a"), "tag_a").join(uses.toDF("tag_b", "n_b"), "tag_b")
            .select("tag_a", "tag_b", "posts", (F.col("posts") / (F.col("n_a") + F.col("n_b") - F.col("posts"))).alias("overlap")))


def author_summary(posts: DataFrame, rollups: DataFrame) -> DataFrame:
    """Posts, retweets, mean sentiment and most used hashtag of every author.

    ``posts`` must hold one row per post_id; ``rollups`` has a row for each
    post with sentences, and its score is null where their lengths sum to 0.
    """
    named = posts.withColumn("author", F.col("user.screen_name")).where("author is not null")
    totals = (named.select("post_id", "author", "retweet_count").join(rollups.select("post_id", "weighted_score"), "post_id", "left")
              .groupBy("author").agg(F.count(F.lit(1)).alias("posts"), F.sum("retweet_count").alias("retweets"),
                                     F.avg("weighted_score").alias("mean_sentiment")))
    uses = named.select("author", F.explode(_entity_tags()).alias("tag")).groupBy("author", "tag").agg(F.count(F.lit(1)).alias("n"))
    top = uses.groupBy("author").agg(F.min_by("tag", F.struct(-F.col("n"), F.col("tag"))).alias("top_tag"))
    return totals.join(top, "author", "left")


def summarise_tags(days: DataFrame, share: float) -> DataFrame:
    """One summary of fixed size per day from (day, tag) rows: the exact number of rows and a sketch of frequent tags.

    The sketch tracks the counts of about 14 / ``share`` tags and is off by less
    than a fifth of ``share`` times the total, however many tags there are.
    """
    tracked = math.ceil(14 / share)
    return days.groupBy("day").agg(F.count(F.lit(1)).alias("total"),
                                   F.expr(f"approx_top_k_accumulate(tag, {tracked})").alias("tags"))


def combine_tag_summaries(summaries: DataFrame, period: Column) -> DataFrame:
    """Summaries of longer periods, as exact as those of days; ``period`` replaces ``day``."""
    return summaries.groupBy(period.alias("day")).agg(
        F.sum("total").alias("total"), F.expr("approx_top_k_combine(tags)").alias("tags"))


def frequent_tags(summaries: DataFrame, share: float) -> DataFrame:
    """Tags that make up ``share`` of a summary's total, with estimated counts.

    None is missing and none has less than half of that share.  The threshold
    lies between the two, so neither the sketch nor rounding can cross them.
    """
    top = F.expr(f"approx_top_k_estimate(tags, {math.ceil(2 / share)})")
    return (summaries.select("day", "total", F.inline(top)).where(F.col("count") >= 0.75 * share * F.col("total"))
            .select("day", F.col("item").alias("tag"), F.col("count").alias("n"), "total"))
