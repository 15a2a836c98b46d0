"""Score texts with a log-bilinear language model next to a unigram one.

The neural model predicts each token from the two before it.  Every context
token has a vector, weighted by its position; the sum of both is compared with
a vector of each possible next token.  Noise-contrastive estimation trains it:
the model learns to tell the token that follows from tokens drawn at random,
so no step needs a sum over the vocabulary.

The 1,024 most frequent words are outputs of their own, all others share outputs
by their last two bytes.  Within such a class the context decides again: its
words are the leaves of a binary tree, and each step down compares the context
with a vector of that fork.  The words with a leaf and a context vector of their
own are those from a count on that grows with the square root of the corpus, so
their number grows with it too.  The rarer words of a class share a leaf, in
which their smoothed counts decide.  So every possible text has a proper
probability, and no step's cost grows with the number of words.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.batches import slices
from tidepool.llm.tables import saved

END = b""
N_WORDS = 1024
N_CLASSES = 1024
N_OUTPUTS = N_WORDS + N_CLASSES
DIMENSIONS = 16
NOISE = 32
BATCH = 4096
CACHED_WORDS = 100_000
MAX_HELD = 400_000
CONTEXTS = 128
GUESSES = 16
SAFE_SCORE = 60
RECENT = (1 << 20) - 3
PLACES = 1 << 16
OWN_START = 0.1
VALUES = [f"value_{i}" for i in range(DIMENSIONS)]


def tokens_of(text: str | None) -> list[bytes]:
    """Words without ASCII white space, A-Z in lower case, and one end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def word_class(word: bytes) -> int:
    return N_WORDS + zlib.crc32(word[-2:]) % N_CLASSES


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            held.update(tokens_of(text))
            if len(held) > MAX_HELD:
                yield pd.DataFrame({"token": held.keys(), "n": held.values()})
                held.clear()
    if held:
        yield pd.DataFrame({"token": held.keys(), "n": held.values()})


def token_counts(texts: DataFrame) -> DataFrame:
    """(token, n) over all rows of ``texts``; a null text is an end alone."""
    return texts.select("text").mapInPandas(_count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def least_own_count(n_tokens: int) -> float:
    """From this count on a word has vectors of its own."""
    return n_tokens ** 0.5 / 25


@dataclass(frozen=True)
class ClassTrees:
    """Binary trees that tell the words of each class apart.

    Output numbers from ``N_OUTPUTS`` on are words within a class; ``tops``
    holds the class of each, and every other output itself.  The path to
    output i is ``nodes[starts[i]:starts[i + 1]]``, with 1 or -1 for the side
    taken in ``sides``.  ``odds`` are the forks' log odds by counts alone.
    """

    tops: np.ndarray
    starts: np.ndarray
    nodes: np.ndarray
    sides: np.ndarray
    odds: np.ndarray

    def steps(self, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All steps to the given outputs: position in ``outputs``, fork and side."""
        first = self.starts[outputs]
        sizes = self.starts[outputs + 1] - first
        rows = np.repeat(np.arange(len(outputs)), sizes)
        at = np.arange(len(rows)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        return rows, self.nodes[at], self.sides[at]


def class_trees(tops: np.ndarray, sizes: np.ndarray) -> ClassTrees:
    """Huffman trees over the words of each class, by the smoothed counts ``sizes``."""
    members, above, odds = defaultdict(list), {}, []
    for output, top in enumerate(tops.tolist()):
        members[top].append((float(sizes[output]), output))
    for heap in members.values():
        heapq.heapify(heap)
        while len(heap) > 1:
            (less, left), (more, right) = heapq.heappop(heap), heapq.heappop(heap)
            above[left], above[right] = (len(odds), 1), (len(odds), -1)
            heapq.heappush(heap, (less + more, len(tops) + len(odds)))
            odds.append(np.log(less / more))
    starts, steps = [0], []
    for output in range(len(tops)):
        while output in above:
            steps.append(above[output])
            output = len(tops) + steps[-1][0]
        starts.append(len(steps))
    nodes, sides = np.array(steps, np.int64).reshape(-1, 2).T
    return ClassTrees(tops, np.array(starts), nodes.copy(), sides.astype(np.float32), np.array(odds, np.float32))


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words by rank, and totals over all words.

    ``outputs`` and ``counts`` hold each frequent word's output number and
    count.  ``class_sizes`` is the smoothed count that each frequent word or
    class stands for.  ``leaf_sizes`` is the same by output number, without
    the words that a class tells apart, and so what a word's own smoothed
    count is divided by.
    """

    ranks: dict[bytes, int]
    outputs: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_distinct: int
    class_sizes: np.ndarray
    leaf_sizes: np.ndarray
    trees: ClassTrees

    def look_up(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens' ranks, -1 for those not among the frequent words, and output numbers."""
        ranks = np.fromiter(map(self.ranks.get, tokens, repeat(-1)), np.int64, len(tokens))
        outputs = self.outputs[ranks]
        for i in np.flatnonzero(ranks < 0):
            outputs[i] = word_class(tokens[i])
        return ranks, outputs


def vocabulary(frequent: list[tuple[bytes, int]], class_totals: dict[int, tuple[int, int]]) -> Vocabulary:
    """``frequent`` words with counts, most frequent first; (tokens, words) per class over all words."""
    sizes = np.full(N_OUTPUTS, 0.5)
    for i, (n, distinct) in class_totals.items():
        sizes[i] += n + 0.5 * distinct
    n_tokens = sum(n for n, _ in class_totals.values())
    for rank, (word, n) in enumerate(frequent[:N_WORDS]):
        sizes[word_class(word)] -= n + 0.5
        sizes[rank] = n + 0.5
    own = [(word_class(word), n + 0.5) for word, n in frequent[N_WORDS:] if n >= least_own_count(n_tokens)]
    leaves = np.concatenate((sizes, [n for _, n in own]))
    for top, n in own:
        leaves[top] -= n
    outputs = [rank if rank < N_WORDS else rank + N_CLASSES if rank < N_WORDS + len(own) else word_class(word)
               for rank, (word, _) in enumerate(frequent)]
    tops = np.concatenate((np.arange(N_OUTPUTS), np.array([top for top, _ in own], np.int64)))
    return Vocabulary({word: rank for rank, (word, _) in enumerate(frequent)}, np.array(outputs + [0]),
                      np.array([n for _, n in frequent] + [0]), n_tokens,
                      sum(distinct for _, distinct in class_totals.values()), sizes, leaves, class_trees(tops, leaves))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Summarise a saved table of token counts.

    The driver receives the class totals, all words with vectors of their own
    and besides them at most 100,000 words: those with counts from a level on
    that a small histogram of all counts gives.
    """
    level = F.floor(F.log2(F.col("n") + 1) * 64)
    held, least = 0, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > CACHED_WORDS:
            least = row["level"] + 1
            break
    ending = F.crc32(F.expr("substring(token, -2, 2)")) % N_CLASSES + N_WORDS
    totals = counts.groupBy(ending.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()
    own = F.col("n") >= least_own_count(sum(row["n"] for row in totals))
    frequent = counts.where((level >= least) | own).select("token", "n").toArrow().sort_by([("n", "descending"), ("token", "ascending")])
    return vocabulary(list(zip(frequent["token"].to_pylist(), frequent["n"].to_pylist())),
                      {row["class"]: (row["n"], row["distinct"]) for row in totals})


class LogBilinear:
    """The parameters and how to train them.

    Those of frequent words and classes are in one flat array.  ``own`` has a
    row for each word within a class, which is added to the class's context
    vector, then one for each fork of the trees.
    """

    def __init__(self, frequencies: np.ndarray, trees: ClassTrees | None = None, flat: np.ndarray | None = None,
                 own: np.ndarray | None = None):
        shares = frequencies / frequencies.sum()
        self.steps = np.cumsum(shares)[:-1].astype(np.float32)
        self.offset = np.log(NOISE * shares).astype(np.float32)
        size = N_OUTPUTS * DIMENSIONS
        if flat is None:
            rng = np.random.default_rng(11)
            flat = np.concatenate((rng.normal(0, 0.1, 2 * size), np.ones(DIMENSIONS), np.full(DIMENSIONS, 0.5),
                                   np.log(shares))).astype(np.float32)
        self.flat, self.squares = flat, np.full(len(flat), 16, np.float32)
        self.cuts = np.cumsum([size, size, 2 * DIMENSIONS])
        self.context, self.target, position, self.bias = np.split(flat, self.cuts)
        self.near, self.far = np.split(position, 2)
        self.trees = trees or class_trees(np.arange(N_OUTPUTS), frequencies)
        self.n_own = len(self.trees.odds)
        self.own = np.zeros((2 * self.n_own, DIMENSIONS), np.float32) if own is None else own
        self.own_squares = np.full_like(self.own, OWN_START)
        self.context, self.target = self.context.reshape(-1, DIMENSIONS), self.target.reshape(-1, DIMENSIONS)

    def given(self, stream: np.ndarray) -> np.ndarray:
        """The context vector of every token."""
        vectors = self.context[self.trees.tops[stream]]
        within = np.flatnonzero(stream >= N_OUTPUTS)
        vectors[within] += self.own[stream[within] - N_OUTPUTS]
        return vectors

    def learn(self, stream: np.ndarray, rng: np.random.Generator, rate: float = 0.08) -> None:
        """One step of noise-contrastive estimation over running text, with noise shared by all its tokens.

        Every token from the third on is predicted from the two before it.  The
        forks on the way to a word within its class learn by plain likelihood.
        """
        given, forks, within = self.given(stream), self.trees.steps(stream[2:]), np.flatnonzero(stream >= N_OUTPUTS)
        words, stream = stream[within] - N_OUTPUTS, self.trees.tops[stream]
        following = stream[2:]
        noise = np.searchsorted(self.steps, rng.random(NOISE, np.float32))
        right, wrong = self.target[following], self.target[noise]
        one, two = given[1:-1], given[:-2]
        guess = one * self.near
        guess += two * self.far
        lead = self.bias - self.offset
        push = _sigmoid(-(np.einsum("ij,ij->i", guess, right) + lead[following]))
        pull = _sigmoid(guess @ wrong.T + lead[noise])
        wanted = right * push[:, None]
        wanted -= pull @ wrong
        rows, nodes, sides = forks
        fork, at_fork = self.own[self.n_own + nodes], guess[rows]
        missed = (sides * _sigmoid(-sides * (np.einsum("ij,ij->i", at_fork, fork) + self.trees.odds[nodes])))[:, None]
        wanted += _scatter(rows, fork * missed, len(guess))
        given_slope = np.zeros_like(given)
        given_slope[1:-1] = wanted * self.near
        given_slope[:-2] += wanted * self.far
        slope = np.empty(len(self.flat), np.float32)
        context, target, position, bias = np.split(slope, self.cuts)
        context[:] = _scatter(stream, given_slope).ravel()
        target[:] = (_scatter(following, guess * push[:, None]) - _scatter(noise, pull.T @ guess)).ravel()
        position[:] = np.concatenate((np.einsum("ij,ij->j", wanted, one), np.einsum("ij,ij->j", wanted, two)))
        bias[:] = np.bincount(following, push, N_OUTPUTS) - np.bincount(noise, pull.sum(axis=0), N_OUTPUTS)
        self.squares += slope * slope
        slope /= np.sqrt(self.squares)
        slope *= rate
        self.flat += slope
        touched, places = np.unique(np.concatenate((words, self.n_own + nodes)), return_inverse=True)
        slope = _scatter(places, np.concatenate((given_slope[within], at_fork * missed)), len(touched))
        self.own_squares[touched] += slope * slope
        self.own[touched] += rate * slope / np.sqrt(self.own_squares[touched])

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores by (near, next) and (far, next), and the log normaliser by (near, far).

        Scores add up over the context, so the normalisers of all contexts are
        one matrix product of exponentials.
        """
        near = (self.context * self.near) @ self.target.T + self.bias
        far = (self.context * self.far) @ self.target.T
        tops = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
        total = np.exp(near - tops[0]) @ np.exp(far - tops[1]).T
        return near, far, np.log(np.maximum(total, 1e-37)) + tops[0] + tops[1].T

    def context_normalisers(self) -> np.ndarray:
        """The log normaliser by (near, far) as in ``tables``, a few contexts at a time and without the scores."""
        far = (self.context * self.far) @ self.target.T
        far_top = far.max(axis=1)
        far -= far_top[:, None]
        shares = np.exp(far, out=far).T
        out = np.empty((N_OUTPUTS, N_OUTPUTS), np.float32)
        for at in range(0, N_OUTPUTS, CONTEXTS):
            near = (self.context[at:at + CONTEXTS] * self.near) @ self.target.T + self.bias
            top = near.max(axis=1, keepdims=True)
            total = np.exp(near - top) @ shares
            out[at:at + CONTEXTS] = np.log(np.maximum(total, 1e-37)) + top + far_top
        return out

    def normalisers(self, guess: np.ndarray) -> np.ndarray:
        """The log normaliser of each context, by matrix products over a few contexts at a time."""
        out, shares, targets = np.empty(len(guess), np.float32), np.exp(self.bias), np.ascontiguousarray(self.target.T)
        # No score exceeds the product of both lengths; small ones need no shift before their exponentials.
        lengths = np.sqrt(np.einsum("ij,ij->i", guess, guess)) * np.sqrt(np.einsum("ij,ij->i", self.target, self.target).max())
        held = np.empty((GUESSES, N_OUTPUTS), np.float32)
        for at in range(0, len(guess), GUESSES):
            some = guess[at:at + GUESSES]
            scores = np.matmul(some, targets, out=held[:len(some)])
            top = 0
            if lengths[at:at + GUESSES].max() > SAFE_SCORE:
                top = scores.max(axis=1)
                scores -= top[:, None]
            np.exp(scores, out=scores)
            out[at:at + GUESSES] = np.log(scores @ shares) + top
        return out

    def log_probabilities(self, stream: np.ndarray, table: np.ndarray,
                          recent: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """Of every output from the third on, given the two before it.

        ``table`` has the normalisers of all contexts without words of a class.
        ``recent``, from ``recent_contexts``, keeps some of the others for later calls.
        """
        given, following, one, two = self.given(stream), self.trees.tops[stream[2:]], stream[1:-1], stream[:-2]
        guess = given[1:-1] * self.near + given[:-2] * self.far
        out = np.einsum("ij,ij->i", guess, self.target[following]) + self.bias[following]
        listed = (one < N_OUTPUTS) & (two < N_OUTPUTS)
        out[listed] -= table[one[listed], two[listed]]
        others = np.flatnonzero(~listed)
        contexts, first, places = np.unique(one[others] * len(self.trees.tops) + two[others], return_index=True, return_inverse=True)
        known, values = recent or recent_contexts()
        slots = contexts % RECENT
        found, new = values[slots], np.flatnonzero(known[slots] != contexts)
        found[new] = self.normalisers(guess[others[first[new]]])
        known[slots[new]], values[slots[new]] = contexts[new], found[new]
        out[others] -= found[places]
        rows, nodes, sides = self.trees.steps(stream[2:])
        leaning = np.einsum("ij,ij->i", guess[rows], self.own[self.n_own + nodes]) + self.trees.odds[nodes]
        return out + np.bincount(rows, np.log(_sigmoid(sides * leaning)), len(out))


def recent_contexts() -> tuple[np.ndarray, np.ndarray]:
    """Room for the numbers of about a million contexts and their normalisers; a newer one takes an older one's place."""
    return np.full(RECENT, -1, np.int64), np.zeros(RECENT, np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.clip(x, -30, 30, out=x)
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _scatter(rows: np.ndarray, values: np.ndarray, size: int = N_OUTPUTS) -> np.ndarray:
    places = (rows[:, None] * DIMENSIONS + np.arange(DIMENSIONS)).ravel()
    return np.bincount(places, values.ravel(), size * DIMENSIONS).reshape(size, DIMENSIONS)


def _train(batches: Iterator[pd.DataFrame], words: Broadcast) -> Iterator[pd.DataFrame]:
    """Train on a task's texts in one pass; yield every vector it changed with the task's number of tokens."""
    known: Vocabulary = words.value
    model, rng, seen = LogBilinear(known.class_sizes, known.trees), np.random.default_rng(5), 0
    end = known.look_up([END])[1]
    waiting = [end, end]
    held = 2
    for batch in batches:
        for text in batch["text"]:
            waiting.append(known.look_up(tokens_of(text))[1])
            held += len(waiting[-1])
            if held >= BATCH + 2:
                stream = np.concatenate(waiting)
                at = 0
                while len(stream) - at >= BATCH + 2:
                    model.learn(stream[at:at + BATCH + 2], rng)
                    at += BATCH
                    seen += BATCH
                waiting, held = [stream[at:]], len(stream) - at
    if held > 2:
        model.learn(np.concatenate(waiting), rng)
        seen += held - 2
    if seen:
        shared = model.flat.reshape(-1, DIMENSIONS)
        vectors = np.concatenate((shared, model.own))
        changed = np.flatnonzero(np.concatenate((np.ones(len(shared), bool), model.own.any(axis=1))))
        for at in range(0, len(changed), PLACES):
            places = changed[at:at + PLACES]
            yield pd.DataFrame(vectors[places].astype(float) * seen, columns=VALUES).assign(place=places, weight=float(seen))


def train_model(texts: DataFrame, words: Vocabulary) -> LogBilinear:
    """Train on all rows of ``texts`` in parallel and average the tasks' parameters by their tokens.

    Every task starts from the same values, so the average is a model of its
    own.  A word within a class is averaged over the tasks that met it.  Without texts the model keeps its first values.
    The driver receives the averages as Arrow columns with a row for each vector, little more than the model's own size.
    """
    shared = texts.sparkSession.sparkContext.broadcast(words)
    parts = texts.select("text").mapInPandas(
        lambda batches: _train(batches, shared), ", ".join(f"{name} double" for name in [*VALUES, "weight"]) + ", place long")
    means = parts.groupBy("place").agg(*[(F.sum(name) / F.sum("weight")).cast("float").alias(name) for name in VALUES]).toArrow()
    model = LogBilinear(words.class_sizes, words.trees)
    if not means.num_rows:
        return model
    n_shared = len(model.flat) // DIMENSIONS
    vectors = np.zeros((n_shared + len(model.own), DIMENSIONS), np.float32)
    vectors[means["place"].to_numpy()] = np.column_stack([means[name].to_numpy() for name in VALUES])
    return LogBilinear(words.class_sizes, words.trees, vectors[:n_shared].ravel(), vectors[n_shared:])


def _score(batches: Iterator[pd.DataFrame], words: Broadcast, model: Broadcast) -> Iterator[pd.DataFrame]:
    """Sum up what a task knows of each text; list its rare words, whose counts are elsewhere."""
    known, (trained, table) = words.value, model.value
    end, recent = known.look_up([END])[1], recent_contexts()
    log_count = np.log10(known.counts + 0.5)
    log_leaf = np.log10(known.leaf_sizes)
    for batch in batches:
        out, texts = [], [text or "" for text in batch["text"]]
        for part in slices(texts):
            tokens = [tokens_of(texts[i]) for i in part]
            found = [known.look_up(own) for own in tokens]
            stream = np.concatenate([piece for _, outputs in found for piece in (end, end, outputs)])
            chosen = trained.log_probabilities(stream, table, recent) / np.log(10)
            at = 0
            for own, (ranks, outputs) in zip(tokens, found):
                choices = float(chosen[at:at + len(own)].sum() - log_leaf[outputs].sum())
                out.append((len(own), int((ranks >= 0).sum()), float(log_count[ranks[ranks >= 0]].sum()), choices,
                            [own[i] for i in np.flatnonzero(ranks < 0)]))
                at += len(own) + 2
        scores = pd.DataFrame(out, columns=["n_tokens", "n_known", "counts", "choices", "rare"])
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True), scores], axis=1)


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every text under a unigram and a neural model of ``training``.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score), one
    row per input row.  Both models cover all words: those of the training
    texts by their counts, others as one unseen word.  A null text is scored
    like an empty one, as an end alone.

    The 100,000 most frequent words, and all with vectors of their own, travel to every task.  The counts of the
    rest stay in a table that is joined with the few tokens that need it.
    """
    spark = documents.sparkSession
    counts = saved(token_counts(training), "token-counts")
    if counts.isEmpty():
        counts = spark.createDataFrame([(bytearray(END), 0)], "token binary, n long")
    words = build_vocabulary(counts)
    model = train_model(training, words)
    shared = spark.sparkContext.broadcast(words), spark.sparkContext.broadcast((model, model.context_normalisers()))
    parts = documents.select("doc_id", "text").mapInPandas(
        lambda batches: _score(batches, *shared),
        "doc_id long, n_tokens long, n_known long, counts double, choices double, rare array<binary>")
    parts = saved(parts.withColumn("row_no", F.monotonically_increasing_id()), "text-scores")
    rare = parts.select("row_no", F.explode("rare").alias("token")).join(counts, "token", "left").groupBy("row_no").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counts"), F.count("n").alias("rare_known"))
    total = words.n_tokens + 0.5 * (words.n_distinct + 1)
    smoothed = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
    return parts.drop("rare").join(rare, "row_no", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(words.n_tokens).cast("long").alias("train_tokens"),
        (smoothed - F.col("n_tokens") * float(np.log10(total))).alias("base_score"),
        (smoothed + F.col("choices")).alias("score"))
