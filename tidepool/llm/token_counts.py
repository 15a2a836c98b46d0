"""Count the subword tokens of texts under a unigram model.

The best segmentation of a word maximises the sum of its pieces' log
probabilities.  The scores of a word's beginnings depend only on those
beginnings, so words that start alike share them: all distinct words of a task
go into one trie, each node is scored once, and a word's token count is read
from the node where it ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
MAX_NODES = 1_000_000
MAX_DEPTH = 64


def ranked_pieces(model_file: str) -> dict[str, float]:
    """Log probabilities for the pieces of a sentencepiece vocabulary file.

    Merge-based vocabularies list pieces by falling frequency without
    probabilities.  Zipf's law supplies them: the piece of rank r is taken to
    occur in proportion to 1 / r.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    pieces = sorted((i for i in range(model.get_piece_size()) if not special(i)), key=lambda i: -model.get_score(i))
    total = np.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {model.id_to_piece(i): -float(np.log(rank) + total) for rank, i in enumerate(pieces, 1)}


class PrefixTrie:
    """Scores of all beginnings of the words seen so far.

    ``nodes`` maps each beginning to its best log probability and the number
    of tokens that reaches it.  A character without a piece costs ten more
    than the rarest piece and stands for as many tokens as it has UTF-8 bytes.
    Past 64 characters a word is scored without keeping nodes, as such
    beginnings are long and rarely shared.
    """

    def __init__(self, pieces: Mapping[str, float], max_nodes: int = MAX_NODES):
        self.pieces, self.max_nodes = pieces, max_nodes
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.nodes = {"": (0.0, 0)}

    def count(self, word: str) -> int:
        """Tokens in the best segmentation of ``word``; of equal ones, the one whose last piece is longest."""
        known = self.nodes.get(word)
        if known:
            return known[1]
        if len(self.nodes) > self.max_nodes:
            self.nodes = {"": (0.0, 0)}
        done = min(len(word) - 1, MAX_DEPTH)
        while word[:done] not in self.nodes:
            done -= 1
        path = [self.nodes[word[:i]] for i in range(max(0, done - self.longest + 1), done + 1)]
        for end in range(done + 1, len(word) + 1):
            score, tokens = path[-1]
            best = (score + self.unknown, tokens + len(word[end - 1].encode("utf-8", "surrogatepass")))
            for back in range(1, min(end, self.longest, len(path)) + 1):
                piece = self.pieces.get(word[end - back:end])
                if piece is not None and path[-back][0] + piece >= best[0]:
                    best = (path[-back][0] + piece, path[-back][1] + 1)
            path.append(best)
            if end <= MAX_DEPTH:
                self.nodes[word[:end]] = best
        return path[-1][1]


class WordCounts(dict):
    """Token counts of whole words, read from the trie when a word first comes up."""

    def __init__(self, trie: PrefixTrie):
        super().__init__()
        self.trie = trie

    def __missing__(self, word: str) -> int:
        if len(self) >= self.trie.max_nodes:
            self.clear()
        self[word] = count = self.trie.count(WORD_START + word)
        return count


def count_tokens(texts: Iterable[str | None], counts: WordCounts) -> list[tuple[int, int]]:
    """Numbers of words and tokens of each text; every word starts with a word mark."""
    out = []
    for text in texts:
        words = (text or "").split()
        out.append((len(words), sum(map(counts.__getitem__, words))))
    return out


def token_count_of(text: Column, pieces: Mapping[str, float]) -> Column:
    """A struct (n_words, n_tokens) for each text; null and blank texts give 0 and 0.

    The trie and the words read from it live as long as their task.  Each
    starts afresh at a million entries, so memory stays bounded and counts exact.
    """
    @F.pandas_udf("n_words long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts = WordCounts(PrefixTrie(pieces))
        for texts in batches:
            yield pd.DataFrame(count_tokens(texts, counts), columns=["n_words", "n_tokens"])

    return counted(text)


def count_document_tokens(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every document.

    The vocabulary file is read once, on the driver; by default it is
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    pieces = ranked_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return documents.select("doc_id", token_count_of(F.col("text"), pieces).alias("found")).select("doc_id", "found.*")
