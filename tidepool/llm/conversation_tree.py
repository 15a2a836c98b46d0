"""A prefix tree of conversations: which ones begin alike, and how far.

Conversations are cut into blocks of a few turns.  They are grouped by their
blocks first: the digest of a block stands for all turns up to its end, so
conversations with equal digests agree that far.  Only where several blocks
follow the same one are these compared turn by turn, once for each different
block and not for each conversation.

Every node of the tree is named by the smallest conversation through it and
by its depth.  The nodes with the same name form a chain, from where that
conversation leaves those with smaller ids to its end.  So sums over a subtree
are sums over its conversations, less what a chain holds above the node, and no
step has to climb the tree level by level.

Digests are two 64-bit hashes, so two of a billion different beginnings are
taken for equal with a probability below 1e-20.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.running import running_totals
from tidepool.llm.tables import saved

KEY = ["key_1", "key_2"]
ABOVE = ["above_1", "above_2"]


@dataclass(frozen=True)
class PrefixTree:
    """``nodes``: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_chars.
    ``ends``: each conversation's conv_id with the node (node_conv_id, depth) at which it ends."""

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame) -> DataFrame:
    """Add ``depth``, the place of every turn in its conversation from 1, by turn, then role, then text; nulls come first."""
    return running_totals(turns, "conv_id", ["turn", "role", "text"], {"depth": ("sum", F.lit(1))})


def _digest(i: int, *parts: Column) -> Column:
    return F.xxhash64(F.lit(i), *parts)


def _blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """One row per conversation and block, with digests of all turns before the block and up to its end."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", _digest(1, role, text).alias("said_1"), _digest(2, role, text).alias("said_2"),
        F.char_length(text).alias("chars"))
    numbered = running_totals(said, "conv_id", ["turn", "said_1", "said_2"], {"depth": ("sum", F.lit(1))})
    blocks = numbered.groupBy("conv_id", F.floor((F.col("depth") - 1) / block_turns).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "said_1", "said_2", "chars"))).alias("turns"))
    own = {name: _block_digest(i, F.col("turns")) for i, name in enumerate(KEY, 1)}
    chained = running_totals(blocks, "conv_id", ["block"], {name: ("bit_xor", digest) for name, digest in own.items()})
    return saved(chained.select("*", *[F.col(key).bitwiseXOR(own[key]).alias(above) for key, above in zip(KEY, ABOVE)]), "blocks")


def _block_digest(i: int, turns: Column) -> Column:
    return _digest(i, turns["depth"], turns["said_1"], turns["said_2"])


def _distinct_blocks(blocks: DataFrame) -> DataFrame:
    """Every different block once, with its conversations counted; ``splits`` tells whether others follow the same turns."""
    groups = saved(blocks.groupBy(*ABOVE, *KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("turns").alias("turns")), "block-groups")
    splits = groups.groupBy(*ABOVE).agg((F.count("*") > 1).alias("splits"))
    return saved(groups.join(splits, ABOVE), "block-groups")


def _turn_nodes(groups: DataFrame, sums: list[str]) -> DataFrame:
    """One row per node below the root, with the sums over all blocks through it.

    Turns of a block without siblings are nodes as they are; the others are
    grouped by the digest of all turns up to them.
    """
    steps = F.transform(F.sequence(F.lit(0), F.size("turns")), lambda i: F.struct(*[
        F.when(i == 0, F.col(above)).otherwise(F.col(above).bitwiseXOR(_block_digest(n, F.slice("turns", 1, i)))).alias(key)
        for n, (key, above) in enumerate(zip(KEY, ABOVE), 1)]))
    rows = (groups.withColumn("steps", steps).select("*", F.posexplode("turns").alias("place", "at"))
            .select("splits", "conv_id", *sums, "at.depth", "at.chars",
                    *[F.col("steps")[F.col("place") + 1][key].alias(key) for key in KEY],
                    *[F.col("steps")[F.col("place")][key].alias(above) for key, above in zip(KEY, ABOVE)]))
    alike = [F.min(name).alias(name) for name in ("conv_id", "depth", "chars", *ABOVE)]
    merged = rows.where("splits").groupBy(*KEY).agg(*alike, *[F.sum(name).alias(name) for name in sums])
    return merged.unionByName(rows.where("not splits").drop("splits"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 4) -> PrefixTree:
    """Build the tree of all beginnings that conversations share.

    ``turns`` has conv_id, turn, role and text; more columns are ignored.  Turns
    follow each other by ``turn``, nulls first, and repeated numbers in a fixed
    order.  A null role or text counts as empty; rows without a conv_id belong
    to no conversation.  ``conversations`` may add the conv_id of some without
    turns, which end at the root, the node of depth 0.  Without conversations
    the tree is empty.

    ``saved_chars`` is what a cache of common beginnings saves below and at a
    node: for each node, its text once for every conversation but the first.
    """
    blocks = _blocks(turns, block_turns)
    groups = _distinct_blocks(blocks)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    ids = saved(ids.where("conv_id is not null").distinct(), "conversation-ids")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        "conv_id", "n_convs", F.lit(0).cast("long").alias("depth"), F.lit(0).alias("chars"),
        *[F.lit(0).cast("long").alias(key) for key in KEY], *[F.lit(None).cast("long").alias(above) for above in ABOVE])
    nodes = saved(_turn_nodes(groups, ["n_convs"]).unionByName(root), "nodes")
    children = nodes.groupBy(*[F.col(above).alias(key) for key, above in zip(KEY, ABOVE)]).agg(F.count("*").alias("n_children"))
    parents = nodes.select(*[F.col(key).alias(above) for key, above in zip(KEY, ABOVE)], F.col("conv_id").alias("parent_conv_id"))
    nodes = (nodes.join(children, KEY, "left").join(parents, ABOVE, "left")
             .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
             .withColumn("saves", (F.col("n_convs") - 1) * F.col("chars")))
    nodes = saved(running_totals(nodes, "conv_id", ["depth"], {"chain_saves": ("sum", F.col("saves"))}), "nodes")

    chains = saved(nodes.groupBy("conv_id").agg(
        F.sum("saves").alias("saves"), F.sum((F.col("n_children") == 0).cast("long")).alias("n_leaves")), "chains")
    through = blocks.select("conv_id", *KEY).join(chains, "conv_id").groupBy(*KEY).agg(
        F.sum("saves").alias("all_saves"), F.sum("n_leaves").alias("n_leaves"))
    sums = _turn_nodes(groups.join(through, KEY), ["all_saves", "n_leaves"]).select(*KEY, "all_saves", "n_leaves")
    everything = chains.agg(F.sum("saves").alias("all_saves"), F.sum("n_leaves").alias("n_leaves"))
    sums = sums.unionByName(everything.select(*[F.lit(0).cast("long").alias(key) for key in KEY], "*"))
    full = nodes.join(sums, KEY).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("all_saves") - F.col("chain_saves") + F.col("saves")).alias("saved_chars"))

    last = blocks.groupBy("conv_id").agg(F.max(F.struct("block", *KEY)).alias("last"))
    last = ids.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"last.{key}", F.lit(0)).alias(key) for key in KEY])
    ends = last.join(nodes.select(*KEY, F.col("conv_id").alias("node_conv_id"), "depth"), KEY)
    return PrefixTree(full, ends.select("conv_id", "node_conv_id", "depth"))


def digest_of_ends(tree: PrefixTree) -> DataFrame:
    """(node_conv_id, depth, ends_sha256): SHA-256 of the ids that end at a node, in order, joined by commas.

    Runs of at most 512 neighbouring ids are joined in parallel; the digest of
    a node then reads its runs one after the other and never holds them all.
    """
    node = ["node_conv_id", "depth"]
    runs = tree.ends.groupBy(*node, F.floor(F.col("conv_id") / 512).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return runs.repartition(*node).sortWithinPartitions(*node, "run").mapInPandas(
        _digest_runs, "node_conv_id long, depth long, ends_sha256 string")


def _digest_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    at, digest = None, None
    for batch in batches:
        done = []
        for conv_id, depth, ids in zip(batch["node_conv_id"], batch["depth"], batch["ids"]):
            if (conv_id, depth) == at:
                digest.update(b"," + ids.encode())
                continue
            if at is not None:
                done.append((*at, digest.hexdigest()))
            at, digest = (conv_id, depth), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["node_conv_id", "depth", "ends_sha256"])
    if at is not None:
        yield pd.DataFrame([(*at, digest.hexdigest())], columns=["node_conv_id", "depth", "ends_sha256"])
