"""Sliding time windows.

Windows start at multiples of the slide since 1970-01-01 UTC and are
half-open: a row at time t is in every window with start <= t < start +
length.  ``F.window`` is used wherever a streaming query must know that the
window follows its watermarked column; for long windows with a short slide
on tables, counts are kept as spans of windows with the same count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import floor_to, seconds
from tidepool.operators.ranking import top_k


def window_column(ts: Column, length: str, slide: str) -> Column:
    return F.window(ts, length, slide)


def flatten_window(df: DataFrame, name: str = "window") -> DataFrame:
    """Replace a window struct by ``window_start`` and ``window_end``."""
    rest = [c for c in df.columns if c != name]
    return df.select(F.col(f"{name}.start").alias("window_start"),
                     F.col(f"{name}.end").alias("window_end"), *rest)


def windowed_partials(df: DataFrame, ts: str, length: str, slide: str,
                      keys: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate rows per sliding window and keys."""
    grouped = df.groupBy(window_column(F.col(ts), length, slide).alias("window"), *keys).agg(*aggs)
    return flatten_window(grouped)


def sliding_counts(df: DataFrame, ts: str, key: str, length: str, slide: str) -> DataFrame:
    """Occurrences of each key per sliding window, only where positive.

    Rows are first counted per (slide step, key), and the windows are then
    written out from the spans in which a count stays the same.
    """
    if seconds(length) % seconds(slide) != 0:
        counted = df.groupBy(window_column(F.col(ts), length, slide).alias("window"), key) \
            .agg(F.count(F.lit(1)).alias("n"))
        return flatten_window(counted)
    spans = count_spans(step_counts(df, ts, key, slide), key, length, slide, by_block=True)
    return spans_to_windows(spans, length, slide).select("window_start", "window_end", key, "n")


def step_counts(df: DataFrame, ts: str, key: str, slide: str) -> DataFrame:
    """Occurrences (``step_start``, key, ``n``) of each key per step of the slide."""
    return (df.groupBy(floor_to(F.col(ts), seconds(slide)).alias("step_start"), key)
            .agg(F.count(F.lit(1)).alias("n")))


def block_seconds(slide: str) -> int:
    """Windows are handled in blocks of about an hour by their start."""
    return seconds(slide) * -(-3600 // seconds(slide))


def blocks_of(step_start: Column, length: str, slide: str) -> Column:
    """The blocks that hold windows with this step, as an array of at most a few numbers."""
    step, block = F.unix_seconds(step_start), block_seconds(slide)
    return F.sequence(F.floor((step - seconds(length) + seconds(slide)) / block), F.floor(step / block))


def count_spans(per_step: DataFrame, key: str, length: str, slide: str, by_block: bool = False) -> DataFrame:
    """The longest runs of sliding windows over which a key's count stays the same and above 0.

    Returns (key, ``first``, ``last``, ``n``), the first and last window start in
    seconds since 1970.  A step's count enters with the first window that holds
    the step and leaves after the last, so a running sum over these changes gives
    the count, and no window is ever added up.  A key has at most two changes per
    step, however often it occurs.  The length must be a multiple of the slide.

    ``by_block`` adds a column ``block`` and cuts the runs at its edges, which
    lets several tasks share a key.
    """
    length_s, slide_s, block_s = seconds(length), seconds(slide), block_seconds(slide)
    step = F.unix_seconds("step_start")
    enters, leaves = step - (length_s - slide_s), step + slide_s
    keys = [key]
    if by_block:
        keys = ["block", key]
        per_step = per_step.select("*", F.explode(blocks_of(F.col("step_start"), length, slide)).alias("block"))
        enters = F.greatest(enters, F.col("block") * block_s)
        leaves = F.least(leaves, (F.col("block") + 1) * block_s)
    changes = F.array(*[F.struct(at.alias("first"), change.alias("change")) for at, change in ((enters, F.col("n")), (leaves, -F.col("n")))])
    changed = (per_step.select(*keys, F.inline(changes)).groupBy(*keys, "first")
               .agg(F.sum("change").alias("change")).where("change <> 0"))
    in_order = Window.partitionBy(*keys).orderBy("first")
    return changed.select(
        *keys, "first", (F.lead("first").over(in_order) - slide_s).alias("last"),
        F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("n")).where("n > 0")


def top_spans(spans: DataFrame, key: str, length: str, slide: str, k: int) -> DataFrame:
    """The ``k`` highest counts of every window, ties by key, with their ``rank`` from 1.

    ``spans`` come from ``count_spans`` with blocks, and so do the result's.
    Blocks are cut into short parts, and counts that can't reach the top anywhere
    in a part are left out of it.  Between two neighbouring changes in a part the
    ranks stay the same, so they are found once for each such stretch and not for
    each window.
    """
    spans = _contenders(_cut_to_parts(spans, length, slide), key, length, slide, k)
    parts = spans.groupBy("block", "part").agg(F.collect_list(F.struct("first", "last", key, "n")).alias("spans"))
    after_last = F.transform("spans.last", lambda last: last + seconds(slide))
    parts = parts.withColumn("edges", F.array_sort(F.array_union("spans.first", after_last)))
    stretches = F.transform("edges", lambda edge, i: F.named_struct(
        F.lit("first"), edge, F.lit("last"), F.get("edges", i + 1) - seconds(slide)))
    spans = parts.select("block", "part", "edges", stretches.alias("stretches"), F.inline("spans"))
    begin = F.array_position("edges", F.col("first")).cast("int")
    end = F.array_position("edges", F.col("last") + seconds(slide)).cast("int")
    pieces = spans.select("block", "part", key, "n", F.explode(F.slice("stretches", begin, end - begin)).alias("piece"))
    return top_k(pieces.select("block", "part", "piece.first", "piece.last", key, "n"),
                 ["block", "part", "first"], [F.desc("n"), F.asc(key)], k).drop("part")


def _part_seconds(length: str, slide: str) -> int:
    """A tenth of a window's length, in which counts change little."""
    return seconds(slide) * max(1, seconds(length) // seconds(slide) // 10)


def _cut_to_parts(spans: DataFrame, length: str, slide: str) -> DataFrame:
    """Cut spans at the edges of parts, whose number ``part`` is added."""
    part_s = _part_seconds(length, slide)
    parts = F.sequence(F.floor(F.col("first") / part_s), F.floor(F.col("last") / part_s))
    return spans.select("*", F.explode(parts).alias("part")).withColumns({
        "first": F.greatest("first", F.col("part") * part_s),
        "last": F.least("last", (F.col("part") + 1) * part_s - seconds(slide))})


def _contenders(spans: DataFrame, key: str, length: str, slide: str, k: int) -> DataFrame:
    """Leave out spans that rank behind the lowest counts of ``k`` other keys in their part.

    Those ``k`` are ahead in every window of the part, so no window's top is
    touched.  Their last count, one row per part, travels to every task, so
    that only the spans that stay are shuffled.
    """
    covered = F.sum(F.col("last") - F.col("first") + seconds(slide))
    always = spans.groupBy("block", "part", key).agg(F.min("n").alias("_floor"), covered.alias("_covered")).where(
        F.col("_covered") == _part_seconds(length, slide))
    floors = top_k(always, ["block", "part"], [F.desc("_floor"), F.asc(key)], k).where(F.col("rank") == k).select(
        "block", "part", "_floor", F.col(key).alias("_floor_key"))
    ahead = (F.col("n") > F.col("_floor")) | ((F.col("n") == F.col("_floor")) & (F.col(key) <= F.col("_floor_key")))
    return spans.join(F.broadcast(floors), ["block", "part"], "left").where(F.col("_floor").isNull() | ahead).select(
        "block", "part", key, "first", "last", "n")


def spans_to_windows(spans: DataFrame, length: str, slide: str) -> DataFrame:
    """One row per window (``window_start``, ``window_end``) for each of the spans ``first`` to ``last``."""
    starts = F.sequence("first", "last", F.lit(seconds(slide)).cast("long"))
    rest = [name for name in spans.columns if name not in ("block", "first", "last")]
    return spans.select(*rest, F.explode(starts).alias("_start")).select(
        F.timestamp_seconds("_start").alias("window_start"),
        F.timestamp_seconds(F.col("_start") + seconds(length)).alias("window_end"), *rest)
