"""Languages of a text as a mixture, from character n-gram likelihoods.

Training counts hashed letter trigrams per language over all labelled texts.
A text is then read as words that each come from one language: the word's
likelihood is the product of its trigrams' likelihoods, and expectation-
maximisation estimates in which proportions the languages were mixed.  The
set of languages grows while the likelihood gained outweighs a penalty for
each added language, so stray foreign words do not count as a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.batches import SLICE_CHARS, code_points, folded_letters, limit_batches, slices

UNDETERMINED = "und"
BUCKETS = 1 << 15
RESULT = "lang string, score double, share double, languages array<string>, shares array<double>"


@dataclass(frozen=True)
class LanguageModel:
    """``weights[b, l]``: log probability of trigram bucket b in language l."""

    languages: list[str]
    weights: np.ndarray


def letter_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram around each letter, and where words start.

    Words are runs of letters; a space stands for what borders a word.
    """
    points = np.concatenate(([32], folded_letters()[code_points(text)], [32])).astype(np.uint32)
    at = np.flatnonzero(points != 32)
    before = points[at - 1]
    mixed = (before * np.uint32(0x9E3779B1)) ^ (points[at] * np.uint32(0x85EBCA77))
    mixed = (mixed ^ (mixed >> np.uint32(15)) ^ (points[at + 1] * np.uint32(0xC2B2AE3D))) * np.uint32(0x27D4EB2F)
    return (mixed >> np.uint32(17)).astype(np.int64), np.flatnonzero(before == 32)


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            texts = texts.tolist()
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for part in slices(texts):
                joined = "\n".join(texts[i] for i in part)
                for at in range(0, len(joined), SLICE_CHARS):
                    total += np.bincount(letter_trigrams(joined[at:at + SLICE_CHARS])[0], minlength=BUCKETS)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})


def train_languages(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn trigram probabilities from all rows of ``labelled`` (lang, text).

    Rows without a language or text are left out.  Each task sends one count
    per language and bucket, so the driver receives at most 32,768 sums per
    language whatever the corpus size.  No usable row gives an empty model.
    """
    limit_batches(labelled.sparkSession)
    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    sums = (rows.mapInPandas(_count_trigrams, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sums["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), smoothing)
    for i, lang in enumerate(languages):
        own = sums[sums["lang"] == lang]
        counts[own["bucket"].to_numpy(), i] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _word_likelihoods(text: str, model: LanguageModel) -> np.ndarray:
    """A row per word: its likelihood in each language, relative to the best."""
    parts = []
    for at in range(0, len(text), SLICE_CHARS):
        buckets, starts = letter_trigrams(text[at:at + SLICE_CHARS])
        if len(starts):
            logs = np.add.reduceat(model.weights[buckets], starts, axis=0)
            parts.append(np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -30)))
    return np.concatenate(parts) if parts else np.empty((0, len(model.languages)), np.float32)


def _mix(likelihoods: np.ndarray, first: np.ndarray, sizes: np.ndarray, allowed: np.ndarray,
         rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many texts at once: shares and log likelihoods.

    ``first`` and ``sizes`` say where each text's words stand; ``allowed``
    marks the languages its mixture may use.
    """
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        joint = likelihoods * np.repeat(shares, sizes, axis=0)
        shares = np.add.reduceat(joint / joint.sum(axis=1, keepdims=True), first, axis=0) / sizes[:, None]
    total = (likelihoods * np.repeat(shares, sizes, axis=0)).sum(axis=1)
    return shares, np.add.reduceat(np.log(np.maximum(total, 1e-30)), first)


def infer_mixtures(likelihoods: np.ndarray, sizes: np.ndarray, penalty: float = 3.0,
                   rounds: int = 12) -> np.ndarray:
    """Language shares of each text, over the set of languages worth their penalty.

    ``sizes`` are the texts' word counts, all above 0.  Candidates join in the
    order of their shares in the mixture of all languages; a text's set stops
    growing when one more language does not gain ``penalty * log(words)``.
    """
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    n_languages = likelihoods.shape[1]
    single = np.add.reduceat(np.log(np.maximum(likelihoods, 1e-30)), first, axis=0)
    best_shares = np.eye(n_languages)[single.argmax(axis=1)]
    best = single.max(axis=1)
    everything, _ = _mix(likelihoods, first, sizes, np.ones((len(sizes), n_languages)), rounds)
    rank = (-everything).argsort(axis=1, kind="stable").argsort(axis=1, kind="stable")
    growing = np.flatnonzero(everything.max(axis=1) < 1 - 0.5 / sizes)
    for k in range(2, n_languages + 1):
        if not len(growing):
            break
        rows = np.concatenate([np.arange(first[i], first[i] + sizes[i]) for i in growing])
        n = sizes[growing]
        starts = np.concatenate(([0], np.cumsum(n)[:-1]))
        shares, fit = _mix(likelihoods[rows], starts, n, (rank[growing] < k).astype(float), rounds)
        gained = fit - penalty * (k - 1) * np.log(n + 1.0)
        better = gained > best[growing]
        best[growing[better]] = gained[better]
        best_shares[growing[better]] = shares[better]
        growing = growing[better]
    return best_shares


def identify(texts: list[str | None], model: LanguageModel, penalty: float = 3.0) -> pd.DataFrame:
    """The columns of ``RESULT`` for each text."""
    out = [(UNDETERMINED, 0.0, 0.0, [], [])] * len(texts)
    texts = [text or "" for text in texts]
    for part in slices(texts) if model.languages else ():
        likelihoods = [_word_likelihoods(texts[i], model) for i in part]
        known = [k for k, words in enumerate(likelihoods) if len(words)]
        if not known:
            continue
        sizes = np.array([len(likelihoods[k]) for k in known])
        shares = infer_mixtures(np.concatenate([likelihoods[k] for k in known]), sizes, penalty)
        for k, n, row in zip(known, sizes, shares):
            order = [i for i in np.argsort(-row, kind="stable") if row[i] > 0]
            top = float(row[order[0]])
            score = (n * top + 0.5) / (n + 0.5 * len(model.languages))
            out[part[k]] = (model.languages[order[0]], min(1.0, score), top,
                            [model.languages[i] for i in order], [float(row[i]) for i in order])
    return pd.DataFrame(out, columns=["lang", "score", "share", "languages", "shares"])


def language_of(text: Column, model: LanguageModel, penalty: float = 3.0) -> Column:
    """A struct for each text: main language, score, share, all languages and shares.

    ``score`` is the main language's share, drawn towards chance for texts of
    a few words.  Null texts and texts without a letter give ``und``, 0 and
    empty lists.  Equal shares go to the language that sorts first.
    """
    @F.pandas_udf(RESULT)
    def found(texts: pd.Series) -> pd.DataFrame:
        return identify(texts.tolist(), model, penalty)

    return found(text)


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows whose text is in a known language or a mixture of them; with an empty model, those with a letter."""
    if not model.languages:
        return documents.where(F.col("text").rlike("\\p{L}"))
    limit_batches(documents.sparkSession)
    found = documents.select(F.struct("*").alias("row"), language_of(F.col("text"), model).alias("found"))
    return found.where(F.col("found.lang") != UNDETERMINED).select("row.*")
