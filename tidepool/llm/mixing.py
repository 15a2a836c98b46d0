"""Mix sources to target weights, spread evenly over output shards.

Each source is cut into blocks of about equal word counts by a hash of the
document id, which also puts them in random order.  A source's target says how
many of its blocks the mix draws, more than once round if the target exceeds
its size.  A splitting tree then deals these quotas to the output shards: at
each node a multivariate hypergeometric draw decides how many blocks of every
source go left, so every shard gets a random, near equal share and no draw is
lost or doubled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import saved

WORD = "[^\\x20\\x09-\\x0D]+"
BLOCK_WORDS = 1 << 20
LAST_BLOCKS = 16


def cycle_weights(sources: Sequence[str | None], weights: Sequence[float] = (5, 2, 1)) -> list[float]:
    """Repeat ``weights`` over the sources in code point order, null last."""
    order = sorted(range(len(sources)), key=lambda i: (sources[i] is None, sources[i] or ""))
    own = [0.0] * len(sources)
    for place, i in enumerate(order):
        own[i] = float(weights[place % len(weights)])
    return own


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, none above ``most`` times its size; the excess is shared again."""
    targets, left, open_ = [0.0] * len(sizes), float(total), set(range(len(sizes)))
    while open_:
        rate = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if rate * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else rate * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def split_quotas(quotas: np.ndarray, n_shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal the block quotas of all sources to shards: a row per shard, whose columns sum to ``quotas``."""
    if n_shards == 1:
        return quotas[None, :]
    half = n_shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // n_shards, method="marginals")
    return np.concatenate((split_quotas(left, half, rng), split_quotas(quotas - left, n_shards - half, rng)))


def _fill(block: pd.DataFrame) -> pd.DataFrame:
    """Take documents of a source's last blocks in random order while they fit its remaining words."""
    block = block.sort_values(["draw", "doc_id"], kind="stable")
    left, taken = float(block["rest"].iloc[0]), []
    for size in block["size"]:
        taken.append(size <= left)
        left -= size * taken[-1]
    return block.loc[taken, ["source", "doc_id", "size"]]


def _fill_up(documents: DataFrame, rests: dict[str | None, tuple[int, float]]) -> DataFrame:
    """Choose single documents (source, doc_id, size, draw, block) for the words that each source still misses.

    ``rests`` has a source's first open block and its missing words.  Each
    round leaves out the documents that are longer than the rest, takes whole
    blocks of the others while they fit, then single ones of the next blocks.
    It ends when every document left is longer than the rest.
    """
    spark, schema = documents.sparkSession, "source string, doc_id long, size long"
    chosen = spark.createDataFrame([], schema)
    while rests:
        state = spark.createDataFrame([(name, *rest) for name, rest in rests.items()], "name string, start long, rest double")
        fitting = documents.join(F.broadcast(state), F.col("source").eqNullSafe(F.col("name"))).where("block >= start and size <= rest")
        earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        sums = fitting.groupBy("source", "rest", "block").agg(F.sum("size").alias("words")).select(
            "*", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
        cuts = sums.groupBy("source").agg(F.min(F.when(F.expr("before + words > rest"), F.struct("block", "before"))).alias("cut")).collect()
        if not cuts:
            break
        ends = [(row.source, *(row.cut or (None, None))) for row in cuts]
        fitting = fitting.join(F.broadcast(spark.createDataFrame(ends, "own string, cut long, before long")),
                               F.col("source").eqNullSafe(F.col("own")))
        single = fitting.where(f"block between cut and cut + {LAST_BLOCKS - 1}").withColumn("rest", F.expr("rest - before"))
        taken = saved(fitting.where("cut is null or block < cut").select("source", "doc_id", "size").union(
            single.groupBy("source").applyInPandas(_fill, schema)), "extras")
        words = {row.source: row.words for row in taken.groupBy("source").agg(F.sum("size").alias("words")).collect()}
        rests = {name: (cut + LAST_BLOCKS, rests[name][1] - words.get(name, 0)) for name, cut, _ in ends if cut is not None}
        chosen = chosen.union(taken)
    return chosen.select("source", "doc_id", F.lit(1).alias("extra"))


def _draw(seed: int) -> Column:
    """A number from 0 below 1 for each document, which fixes its place in the source's order."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53)


def _block() -> Column:
    return F.least(F.floor(F.col("draw") * F.col("n_blocks")), F.col("n_blocks") - 1)


@dataclass(frozen=True)
class Mix:
    """A finished plan: a row per source, and the documents taken one by one."""

    sources: DataFrame
    extras: DataFrame
    seed: int

    def apply(self, documents: DataFrame) -> DataFrame:
        """Pack each row and add source_size, target and ``shards``, one number per copy taken."""
        rows = documents.select(F.struct("*").alias("row"), "doc_id", F.col("source").alias("own"), _draw(self.seed).alias("draw"))
        rows = rows.join(F.broadcast(self.sources), F.col("own").eqNullSafe(F.col("source")))
        extras = self.extras.toDF("extra_source", "extra_id", "extra")
        rows = rows.select("*", _block().alias("block")).join(
            extras, F.col("own").eqNullSafe(F.col("extra_source")) & F.col("doc_id").eqNullSafe(F.col("extra_id")), "left")
        copies = F.col("rounds") + F.when(F.col("block") < F.col("cut"), 1).otherwise(F.coalesce("extra", F.lit(0)))
        number = lambda copy: copy * F.col("n_blocks") + F.col("block")
        single = F.floor(_draw(self.seed + 2) * (F.size("ends") + 1)).cast("int")
        shards = F.transform(F.sequence(F.lit(1).cast("long"), copies), lambda copy: F.when(
            (copy > F.col("rounds")) & (F.col("block") >= F.col("cut")), single).otherwise(
            F.size(F.filter("ends", lambda end: end <= number(copy - 1)))))
        return rows.select("row", "source_size", "target", F.when(copies > 0, shards).otherwise(
            F.array().cast("array<int>")).alias("shards"))


def plan_mix(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
             most: float = 2.0, n_shards: int = 8, seed: int = 7) -> Mix:
    """Decide what the mix takes of ``sizes`` (doc_id, source, size in words).

    Sources follow ``weights`` in turn, by code point, null last.  They share
    ``share`` times all words, none above ``most`` times its own.  Documents
    are taken whole: past its last full block a source fills up with later
    ones until none left fits its missing words; these go to random shards.
    The same rows and seed give the same mix.  Rows that share a source and doc_id, null included, are
    taken together.

    The driver holds a few numbers per source, not per document or block.
    """
    spark = sizes.sparkSession
    totals = sorted(sizes.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                    key=lambda row: (row.source is None, row.source or ""))
    total = share * sum(row.size for row in totals)
    targets = share_targets([row.size for row in totals], cycle_weights([row.source for row in totals], weights), total, most)
    block_words = min(BLOCK_WORDS, max(1.0, total / (n_shards * 128)))
    plans = [(row.source, row.size, target, int(target // row.size) if row.size else 0, max(1, round(row.size / block_words)))
             for row, target in zip(totals, targets)]
    schema = "source string, source_size long, target double, rounds long, n_blocks long"
    table = spark.createDataFrame(plans, schema).withColumnRenamed("source", "name")
    placed = sizes.select("*", _draw(seed).alias("draw")).join(
        F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).select("*", _block().alias("block"))
    blocks = placed.groupBy("source", "target", "rounds", "source_size", "block").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("target") - F.col("rounds") * F.col("source_size") - F.coalesce(F.sum("words").over(earlier), F.lit(0))
    cuts = {row.source: row for row in blocks.select("source", "block", "words", rest.alias("rest"))
            .where("rest >= 0 and rest < words").collect()}
    quotas = np.array([rounds * n + (cuts[name].block if name in cuts else 0) for name, _, _, rounds, n in plans], dtype=np.int64)
    ends = np.cumsum(split_quotas(quotas, n_shards, np.random.default_rng(seed)), axis=0)[:-1]
    final = spark.createDataFrame(
        [(*plan, int(cuts[plan[0]].block) if plan[0] in cuts else 0, ends[:, i].tolist()) for i, plan in enumerate(plans)],
        schema + ", cut long, ends array<long>")
    later = placed.join(F.broadcast(final.select(F.col("source").alias("own"), "cut")), F.col("source").eqNullSafe(F.col("own")))
    later = later.where("block >= cut and size > 0").groupBy("source", "doc_id", "draw", "block").agg(F.sum("size").alias("size"))
    extras = _fill_up(saved(later, "later"), {name: (int(row.block), float(row.rest)) for name, row in cuts.items()})
    return Mix(final, extras, seed)


def word_counts(documents: DataFrame) -> DataFrame:
    """doc_id, source and number of words of every row, kept in a table of its own."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return saved(documents.select("doc_id", "source", words.alias("size")), "sizes")


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as ``plan_mix`` takes it, shuffled within its shard."""
    mix = plan_mix(word_counts(documents), **options)
    copies = mix.apply(documents).select("row", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.col("row.doc_id"), "copy", F.lit(mix.seed + 1))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = copies.select("row", "shard", order.alias("order")).repartitionByRange(parts, "shard", "order")
    return shuffled.sortWithinPartitions("shard", "order").select("row.*")
