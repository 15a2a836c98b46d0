"""Find benchmark passages in a corpus, also when a few characters changed.

A passage that holds an item of m characters with at most k edits still shares
at least ``m - q + 1 - k * q`` of the item's q-grams, all on neighbouring
diagonals (position in the text minus position in the item).  Shared q-grams
are counted in overlapping bands of diagonals; bands that reach the count are
verified by an alignment that stays within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.batches import code_points, folded_letters_digits, limit_batches, slices

GRAM = 12
FILTER_BITS = 22
STEP = 1 << 40
BLOCK_CHARS = 4_000_000
MATCHES = 1 << 20
RESULT = "array<struct<item_id: long, edits: int, start_char: long, end_char: long>>"


def normalised(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits with one space for what lies between.

    Returns the characters' code points and their positions in ``text``.
    """
    points = folded_letters_digits()[code_points(text)]
    solid = points != 32
    at = np.flatnonzero(solid | np.concatenate(([False], solid[:-1])))
    if len(at) and not solid[at[-1]]:
        at = at[:-1]
    return points[at], at


def gram_hashes(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 12 characters from each position on."""
    if len(points) < GRAM:
        return np.empty(0, np.uint64)
    base = 0x9E3779B97F4A7C15
    power = lambda n: np.uint64(pow(base, n, 1 << 64))
    one = points.astype(np.uint64) + np.uint64(1)
    two = one[:-1] * power(1) + one[1:]
    four = two[:-2] * power(2) + two[2:]
    eight = four[:-4] * power(4) + four[4:]
    twelve = eight[:-4] * power(4) + four[8:]
    return twelve ^ (twelve >> np.uint64(31))


@dataclass(frozen=True)
class BenchmarkBlock:
    """Items of a benchmark with an index of their q-grams."""

    ids: list[int]
    items: list[np.ndarray]
    budgets: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    present: np.ndarray
    longest: int


def index_items(rows: list[tuple[int, str]], max_edit_share: float) -> BenchmarkBlock:
    items = [normalised(text)[0] for _, text in rows]
    hashes = [gram_hashes(item) for item in items]
    every = np.concatenate(hashes)
    owner = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
    place = np.concatenate([np.arange(len(h)) for h in hashes])
    order = np.argsort(every, kind="stable")
    grams, first = np.unique(every[order], return_index=True)
    present = np.zeros(1 << FILTER_BITS, bool)
    present[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
    lengths = np.array([len(item) for item in items])
    budgets = np.minimum((lengths * max_edit_share).astype(np.int64), (lengths - GRAM) // GRAM)
    return BenchmarkBlock([i for i, _ in rows], items, budgets, lengths - GRAM + 1 - budgets * GRAM,
                          grams, np.append(first, len(every)), owner[order], place[order], present, int(lengths.max()))


def benchmark_blocks(benchmark: DataFrame, max_edit_share: float = 0.06,
                     block_chars: int = BLOCK_CHARS) -> Iterator[BenchmarkBlock]:
    """Index the benchmark in blocks of a bounded size, each small enough to send to all tasks.

    Items without an id, without a text or with fewer than 12 letters, digits
    and inner spaces are left out: so short a text is no evidence of a leak.
    """
    rows, used = [], 0
    for item_id, text in benchmark.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator():
        if len(normalised(text)[0]) < GRAM:
            continue
        rows.append((item_id, text))
        used += len(text)
        if used >= block_chars:
            yield index_items(rows, max_edit_share)
            rows, used = [], 0
    if rows:
        yield index_items(rows, max_edit_share)


def align(item: np.ndarray, points: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """Fewest edits that turn ``item`` into a stretch of ``points``: (edits, start, end).

    Only alignments that stay on the diagonals from ``low`` to ``high`` count.
    Ties take the earliest start, then the earliest end.  Each cell holds
    ``edits * STEP + start``, so that one comparison settles both.
    """
    for start in range(max(0, low), min(high, len(points) - len(item)) + 1):
        if points[start] == item[0] and np.array_equal(points[start:start + len(item)], item):
            return 0, start, start + len(item)
    diagonals = np.arange(low, high + 1)
    none = np.int64(1) << 60
    slide = np.arange(len(diagonals)) * STEP
    reach = lambda at: (at >= 0) & (at <= len(points))
    cells = np.where(reach(diagonals), np.clip(diagonals, 0, None), none)
    for i, char in enumerate(item):
        at = diagonals + i
        inside = (at >= 0) & (at < len(points))
        same = np.zeros(len(at), bool)
        same[inside] = points[at[inside]] == char
        matched = np.where(inside, cells + np.where(same, 0, STEP), none)
        skipped = np.append(cells[1:], none) + STEP
        cells = np.minimum(matched, skipped)
        cells = np.minimum.accumulate(cells - slide) + slide
        cells = np.where(reach(at + 1), np.minimum(cells, none), none)
    best = int(cells.argmin())
    return int(cells[best] // STEP), int(cells[best] % STEP), int(diagonals[best]) + len(item)


def count_bands(at: np.ndarray, slot: np.ndarray, block: BenchmarkBlock) -> tuple[np.ndarray, np.ndarray]:
    """Shared q-grams in each band of diagonals of each item: (``item << 40 | band``, count).

    ``at`` are places in the text, ``slot`` their q-grams in the index.  A
    q-gram that an item repeats meets each of its places, so matches are
    expanded and counted a bounded number at a time.
    """
    copies = block.first[slot + 1] - block.first[slot]
    turn = np.cumsum(copies) // MATCHES
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for run in np.split(np.arange(len(at)), np.flatnonzero(np.diff(turn)) + 1):
        n = copies[run]
        entry = np.repeat(block.first[slot[run]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        item = block.owner[entry]
        band = (np.repeat(at[run], n) - block.place[entry] + block.longest) // (block.budgets[item] + 1)
        # Any run of `budget + 1` diagonals lies in one of the bands two widths long.
        found.append(np.unique(np.concatenate((item * (1 << 40) + band + 1, item * (1 << 40) + band)), return_counts=True))
    bands, back = np.unique(np.concatenate([bands for bands, _ in found]), return_inverse=True)
    counts = np.zeros(len(bands), np.int64)
    np.add.at(counts, back, np.concatenate([counts for _, counts in found]))
    return bands, counts


def find_items(texts: list[str | None], block: BenchmarkBlock) -> list[list[dict]]:
    """The benchmark items in each text, with edits and position, in item order."""
    found: list[dict[int, tuple]] = [{} for _ in texts]
    texts = [text or "" for text in texts]
    for part in slices(texts):
        parts = [normalised(texts[i]) for i in part]
        gap = np.zeros(1, np.uint32)
        joined = np.concatenate([x for points, _ in parts for x in (points, gap)])
        starts = np.concatenate(([0], np.cumsum([len(points) + 1 for points, _ in parts])))
        hashes = gram_hashes(joined)
        at = np.flatnonzero(block.present[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        slot = np.minimum(np.searchsorted(block.grams, hashes[at]), len(block.grams) - 1)
        hit = block.grams[slot] == hashes[at]
        bands, counts = count_bands(at[hit], slot[hit], block)
        owner = bands >> 40
        enough = counts >= block.needed[owner]
        for i, b in zip(owner[enough].tolist(), (bands[enough] & ((1 << 40) - 1)).tolist()):
            budget = int(block.budgets[i])
            low = (b - 1) * (budget + 1) - block.longest
            high = low + 2 * budget + 1
            for k in range(max(0, np.searchsorted(starts, low, "right") - 1),
                           min(len(parts), np.searchsorted(starts, high + budget, "right"))):
                (points, places), hits = parts[k], found[part[k]]
                if hits.get(i, (1,))[0] == 0 or not len(points):
                    continue
                edits, start, end = align(block.items[i], points, low - int(starts[k]), high - int(starts[k]))
                if edits <= budget and end > start:
                    place = (edits, int(places[start]), int(places[end - 1]) + 1)
                    hits[i] = min(hits.get(i, place), place)
    return [[{"item_id": block.ids[i], "edits": e, "start_char": s, "end_char": t} for i, (e, s, t) in sorted(hits.items())]
            for hits in found]


def items_in(text: Column, block: BenchmarkBlock) -> Column:
    """The items of one benchmark block in each text; an empty array for none or a null text."""
    @F.pandas_udf(RESULT)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series(find_items(texts.tolist(), block))

    return found(text)


def find_leaks(documents: DataFrame, benchmark: DataFrame, max_edit_share: float = 0.06) -> DataFrame:
    """Every benchmark item that a document contains, up to a share of edited characters.

    Returns (doc_id, item_id, edits, start_char, end_char), one row per document row and
    item: the place with the fewest edits, in characters of the whole text.
    Case, punctuation and white space do not matter.  An empty benchmark finds
    nothing.
    """
    limit_batches(documents.sparkSession)
    nothing = documents.select("doc_id", F.lit(None).cast(RESULT).alias("hits")).where("false")
    hits = nothing
    for block in benchmark_blocks(benchmark, max_edit_share):
        hits = hits.union(documents.select("doc_id", items_in(F.col("text"), block).alias("hits")))
    return hits.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*")


def drop_leaking(documents: DataFrame, benchmark: DataFrame, max_edit_share: float = 0.06) -> DataFrame:
    """The documents that contain no benchmark item."""
    limit_batches(documents.sparkSession)
    for block in benchmark_blocks(benchmark, max_edit_share):
        marked = documents.select(F.struct("*").alias("row"), items_in(F.col("text"), block).alias("hits"))
        documents = marked.where(F.size("hits") == 0).select("row.*")
    return documents
