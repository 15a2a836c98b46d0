"""Near-duplicate texts by fingerprints that differ in few bits.

A fingerprint sums up the hashes of a text's word shingles, bit by bit.  Two
texts are linked when their fingerprints differ in at most ``max_distance``
bits.  The search cuts fingerprints into segments: if two differ in d bits
overall, some segment differs in at most d divided by the number of segments.
So each fingerprint looks up the few values near each of its segments in a
table of all segments, and the whole distance is checked on what matches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.batches import limit_batches
from tidepool.llm.components import connected_components
from tidepool.llm.tables import saved

BITS = 64
CHUNK = 1 << 16


def fingerprint(text: str | None, width: int = 3) -> int:
    """The 64-bit fingerprint of a text, as a signed number.

    Words are runs without ASCII white space, with A-Z lower-cased.  Fewer
    than ``width`` words make one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ones, total = np.zeros(BITS, np.int64), max(1, len(words) - width + 1)
    for at in range(0, total, CHUNK):
        part = words[at:at + CHUNK + width - 1]
        shingles = zip(*(part[i:] for i in range(width))) if len(part) >= width else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint_of(text: Column, width: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, width) for text in texts], dtype="int64")

    return fingerprints(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs (a, b) of different values of ``prints.fingerprint`` within ``max_distance`` bits.

    There are enough segments that a near pair agrees on one up to a single
    bit.  That bit is 0 in one of the two, so only flips from 0 to 1 are
    looked up, and each pair is found from one side.
    """
    count = max_distance // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    segments = [sum(1 << bit for bit in range(low, high)) for low, high in zip(edges, edges[1:])]
    prints = prints.select("fingerprint").distinct()
    table = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("segment"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("key"))
        for i, mask in enumerate(segments)])).alias("s")).select("s.*", F.col("fingerprint").alias("b"))
    flips = F.explode(F.array(*[
        F.struct(F.lit(i).alias("segment"), F.lit(_signed(mask)).alias("mask"), F.lit(_signed(flip)).alias("flip"))
        for i, mask in enumerate(segments)
        for flip in [0, *(1 << bit for bit in range(edges[i], edges[i + 1]))]]))
    probes = (prints.select(F.col("fingerprint").alias("a"), flips.alias("s")).select("a", "s.*")
              .where(F.col("a").bitwiseAND(F.col("flip")) == 0)
              .select("a", "segment", "flip", F.col("a").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("mask")).alias("key")))
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance) & ((F.col("flip") != 0) | (F.col("a") < F.col("b")))
    return (probes.join(table, ["segment", "key"]).where(near)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _grouped(documents: DataFrame, width: int, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, fingerprint) of every row, and each fingerprint's (group, component_id).

    A group goes by a fingerprint, so it has a name even if none of its rows has a doc_id.
    """
    limit_batches(documents.sparkSession)
    rows = saved(documents.select("doc_id", fingerprint_of(F.col("text"), width).alias("fingerprint")), "fingerprints")
    firsts = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    groups = saved(connected_components(near_fingerprints(firsts, max_distance))
                   .join(firsts, F.col("node") == F.col("fingerprint")).select("fingerprint", "component", "first"), "groups")
    names = groups.groupBy("component").agg(F.min("first").alias("name"))
    names = groups.join(names, "component").select("fingerprint", "component", "name")
    labels = firsts.join(names, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"), F.coalesce("name", "first").alias("component_id"))
    return rows, saved(labels, "groups")


def near_duplicates(documents: DataFrame, width: int = 3, max_distance: int = 3) -> DataFrame:
    """Fingerprint every document and label its group of near duplicates.

    Returns (doc_id, fingerprint, component_id), one row per input row.  The
    component is the smallest doc_id that links reach, possibly over other
    documents.  Copies share a fingerprint and so meet as one value: only
    different fingerprints are compared.  Documents without words all have
    fingerprint 0 and form a group.  A null doc_id is never a component's
    name; a group of such rows alone has a null one.
    """
    rows, labels = _grouped(documents, width, max_distance)
    return rows.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, width: int = 3, max_distance: int = 3) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest doc_id; rows without one come last.

    A doc_id that only one row has names that row's decision.  Rows that share
    a doc_id or have none are decided by their own fingerprints, so different
    texts under one doc_id both stay.
    """
    rows, labels = _grouped(documents, width, max_distance)
    decided = rows.where("doc_id is not null").join(labels, "fingerprint").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.max(F.col("doc_id") != F.col("component_id")).alias("drop"))
    decided = saved(decided.where("drop or n > 1").select("doc_id", "n"), "dropped")
    kept = documents.where("doc_id is not null").join(decided, "doc_id", "left_anti").select(documents.columns)
    shared = documents.join(decided.where("n > 1"), "doc_id", "left_semi").select(documents.columns)
    unnamed = shared.union(documents.where("doc_id is null")).select(F.struct("*").alias("row"))
    unnamed = unnamed.select("row", fingerprint_of(F.col("row.text"), width).alias("fingerprint")).join(labels, "fingerprint")
    first = unnamed.where(F.col("row.doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["group"])
    return kept.union(first.select("row.*"))
