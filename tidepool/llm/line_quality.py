"""Judge documents by labelling their lines as content or boilerplate.

A linear-chain conditional random field scores each line by its make-up and
each step between neighbouring lines.  Viterbi decoding gives the best label
sequence; a document stays if enough of its words are on content lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.batches import code_points, slices

SPACES = " \t\n\r\x0b\f"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
N_FEATURES = 10
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, content_share double")


@dataclass(frozen=True)
class LineModel:
    """``weights`` give a line's score as content (boilerplate scores 0); ``steps[a, b]`` that of b after a."""

    weights: np.ndarray
    steps: np.ndarray


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of five that occur twice or more in the text, first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    runs = np.fromiter((hash(b" ".join(run)) for run in zip(*(words[i:] for i in range(WINDOW)))), np.int64, n)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(runs, twice).astype(np.int64)
    return int((np.convolve(starts, np.ones(WINDOW, np.int64)) > 0).sum())


@cache
def _kinds() -> np.ndarray:
    """Code point kinds: 0 white space, 1 lower case or caseless letter, 2 upper case, 3 digit, 4 symbol, 5 other."""
    kinds = np.full(0x110000, 5, np.uint8)
    for i in range(0x110000):
        char = chr(i)
        if char in SPACES:
            kinds[i] = 0
        elif char in SYMBOLS:
            kinds[i] = 4
        elif char.isalpha():
            kinds[i] = 2 if char.isupper() else 1
        elif char.isdecimal():
            kinds[i] = 3
    return kinds


def line_features(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Features and word counts of the lines that have a word, and how many repeat an earlier line."""
    lines = text.split("\n")
    lengths = np.array([len(line) + 1 for line in lines])
    kinds = _kinds()[code_points(text + "\n")]
    starts = np.cumsum(lengths) - lengths
    space, low, high, digit, symbol, other = (np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(6))
    solid = np.flatnonzero(lengths > space)
    seen, again, n_words, fresh = set(), np.zeros(len(solid)), np.zeros(len(solid)), np.zeros(len(solid))
    for k, i in enumerate(solid):
        words = lines[i].encode("utf-8", "surrogatepass").split()
        n_words[k], fresh[k], again[k] = len(words), len(set(words)), lines[i] in seen
        seen.add(lines[i])
    chars = (lengths - space)[solid]
    letters = np.maximum(1, (low + high)[solid])
    # Longer lines carry more evidence, so their features weigh more.
    features = np.log1p(n_words)[:, None] / 2 * np.stack([
        np.ones(len(solid)), np.log1p(n_words) / 3, chars / n_words / 10, high[solid] / letters,
        digit[solid] / chars * 3, symbol[solid] / chars * 5, other[solid] / chars * 5,
        1 - fresh / n_words, again, np.minimum(1, symbol[solid] / n_words) * 2], axis=1)
    return features, n_words, int(again.sum())


def _columns(sizes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order texts by falling number of lines; per step, the rows of all texts that reach it."""
    first = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    reach = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left") if len(sizes) else []
    return order, [first[:n] + t for t, n in enumerate(reach)]


def viterbi(scores: np.ndarray, steps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The best label (1 content, 0 boilerplate) of every line; ties go to content.

    ``scores`` are the lines' content scores, text after text; ``sizes`` the
    texts' numbers of lines, all above 0.
    """
    _, columns = _columns(sizes)
    best = np.stack([np.zeros(len(scores)), scores], axis=1)
    came = np.zeros((len(scores), 2), np.int8)
    for before, rows in zip(columns, columns[1:]):
        ways = best[before[:len(rows)], :, None] + steps
        came[rows] = ways[:, 1] >= ways[:, 0]
        best[rows] += ways.max(axis=1)
    labels = np.zeros(len(scores), np.int8)
    for t in range(len(columns) - 1, -1, -1):
        rows, after = columns[t], columns[t + 1] if t + 1 < len(columns) else columns[t][:0]
        labels[rows] = best[rows, 1] >= best[rows, 0]
        labels[rows[:len(after)]] = came[after, labels[after]]
    return labels


def _climb(rows_x: np.ndarray, truth: np.ndarray, share: np.ndarray, columns: list[np.ndarray], chained: bool,
           rounds: int = 150, rate: float = 0.2) -> LineModel:
    """Maximise the likelihood of the line labels ``truth``, each text weighted by its ``share``.

    Unless ``chained``, lines are taken as independent and the steps stay 0.
    """
    weights, steps = np.zeros(N_FEATURES), np.zeros((2, 2))
    columns = columns if chained else [np.arange(len(truth))]
    taken = np.zeros((2, 2))
    for before, rows in zip(columns, columns[1:]):
        np.add.at(taken, (truth[before[:len(rows)]], truth[rows]), share[rows])
    moments = [np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4)]
    for turn in range(1, rounds + 1):
        unary = np.stack([np.zeros(len(truth)), rows_x @ weights], axis=1)
        ahead, behind = unary.copy(), np.zeros_like(unary)
        for before, rows in zip(columns, columns[1:]):
            ahead[rows] += np.logaddexp.reduce(ahead[before[:len(rows)], :, None] + steps, axis=1)
        for before, rows in reversed(list(zip(columns, columns[1:]))):
            behind[before[:len(rows)]] = np.logaddexp.reduce(steps + (unary + behind)[rows][:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead + behind, axis=1)
        content = np.exp(ahead[:, 1] + behind[:, 1] - total)
        slope_steps = taken.copy()
        for before, rows in zip(columns, columns[1:]):
            before = before[:len(rows)]
            pairs = np.exp(ahead[before, :, None] + steps + (unary + behind)[rows][:, None, :] - total[rows, None, None])
            slope_steps -= (share[rows, None, None] * pairs).sum(axis=0)
        slope = np.concatenate((rows_x.T @ (share * (truth - content)), slope_steps.ravel())) / len(truth)
        slope -= 0.001 * np.concatenate((weights, steps.ravel()))
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope ** 2]
        move = rate * (moments[0] / (1 - 0.9 ** turn)) / (np.sqrt(moments[1] / (1 - 0.99 ** turn)) + 1e-8)
        weights, steps = weights + move[:N_FEATURES], steps + move[N_FEATURES:].reshape(2, 2)
    return LineModel(weights, steps)


def agree(lines: np.ndarray, scores: np.ndarray, n_words: np.ndarray, good: bool) -> np.ndarray:
    """Change the fewest sure line labels so that over half of a text's words carry the text's label."""
    against = np.flatnonzero(lines != good)
    against = against[np.argsort(-scores[against] if good else scores[against], kind="stable")]
    missing = n_words.sum() / 2 - n_words[lines == good].sum()
    if missing < 0:
        return lines
    lines = lines.copy()
    lines[against[:np.searchsorted(np.cumsum(n_words[against]), missing, "right") + 1]] = good
    return lines


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], turns: int = 2) -> LineModel:
    """Learn to label lines from texts (line features, line word counts) of which only the whole is labelled.

    A good text may hold boilerplate and a bad one content, so line labels are
    estimated in turns.  Lines first take their text's label and are fitted
    one by one.  Each turn then decodes them anew, corrects them where most of
    a text would contradict its label, and fits the whole chain to the result.
    """
    if len(set(labels)) < 2:
        return LineModel(np.zeros(N_FEATURES), np.zeros((2, 2)))
    sizes = np.array([len(x) for x, _ in texts])
    rows_x, ends = np.concatenate([x for x, _ in texts]), np.cumsum(sizes)
    truth = np.repeat(np.array(labels, np.int64), sizes)
    share = np.where(truth > 0, 1.0, truth.sum() / max(1, len(truth) - truth.sum())) ** 0.5
    _, columns = _columns(sizes)
    model = _climb(rows_x, truth, share, columns, chained=False)
    for _ in range(turns):
        scores = rows_x @ model.weights
        found = viterbi(scores, model.steps, sizes).astype(np.int64)
        truth = np.concatenate([agree(found[end - len(x):end], scores[end - len(x):end], n_words, bool(label))
                                for (x, n_words), label, end in zip(texts, labels, ends)])
        model = _climb(rows_x, truth, share, columns, chained=True)
    return model


def train_lines(documents: DataFrame, labels: DataFrame, max_documents: int = 3000) -> LineModel:
    """Fit the line model on a sample of documents labelled good (1) or bad (0).

    The sample holds the ``max_documents`` labels with the lowest hash of
    their doc_id: a bound on driver memory and fitting time.  Without both
    labels the model scores every line 0, and everything counts as content.
    """
    sample = (labels.select("doc_id", "quality").where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    rows = (documents.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("quality").alias("quality")).collect())
    rows.sort(key=lambda row: row.doc_id)
    texts = [(line_features(row.text)[:2], int(row.quality)) for row in rows]
    texts = [(lines, label) for lines, label in texts if len(lines[0])]
    return fit([lines for lines, _ in texts], [label for _, label in texts])


def judge(texts: list[str | None], model: LineModel, min_content: float) -> pd.DataFrame:
    """The columns of ``RESULT`` for each text."""
    texts, out = [text or "" for text in texts], []
    for part in slices(texts):
        lines = [line_features(texts[i]) for i in part]
        sizes = np.array([len(x) for x, _, _ in lines])
        labels = viterbi(np.concatenate([x for x, _, _ in lines]) @ model.weights, model.steps, sizes[sizes > 0])
        for i, (_, words_on, repeats), end in zip(part, lines, np.cumsum(sizes)):
            text = texts[i]
            words = text.encode("utf-8", "surrogatepass").split()
            repeated = repeated_words(words)
            failed = len(words) < 10 or 100 * repeated > 20 * len(words)
            share = float(words_on @ labels[end - len(words_on):end] / len(words)) if words else 0.0
            out.append((len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeats,
                        repeated, failed, not failed and share >= min_content, share))
    return pd.DataFrame(out, columns=[field.split()[0] for field in RESULT.split(", ")])


def quality_of(text: Column, model: LineModel, min_content: float = 0.5) -> Column:
    """A struct with a text's counts, the share of its words on content lines and the verdict.

    Words are runs without ASCII white space.  Texts of fewer than 10 words,
    or with over a fifth of them in repeated runs of five, fail outright; so
    do null and empty texts.
    """
    @F.pandas_udf(RESULT)
    def judged(texts: pd.Series) -> pd.DataFrame:
        return judge(texts.tolist(), model, min_content)

    return judged(text)
