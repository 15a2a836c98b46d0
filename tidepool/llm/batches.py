"""Helpers for vectorised work on batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
from pyspark.sql import SparkSession

SLICE_CHARS = 1 << 18
BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers at most 4 MB at a time, or one longer text.

    Spark's own limit is 10,000 rows, so a batch would grow with the texts, in
    the executor and again in each of its workers, which keep the memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def slices(texts: Sequence[str], budget: int = SLICE_CHARS) -> Iterator[range]:
    """Cut a batch into runs of at most ``budget`` characters, or one longer text."""
    start, used = 0, 0
    for i, text in enumerate(texts):
        if i > start and used + len(text) > budget:
            yield range(start, i)
            start, used = i, 0
        used += len(text)
    if start < len(texts):
        yield range(start, len(texts))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


@cache
def folded_letters() -> np.ndarray:
    """For every code point: its lower-case form if it is a letter, else a space."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for i in range(0x110000):
        if (char := chr(i)).isalpha():
            low = char.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


@cache
def folded_letters_digits() -> np.ndarray:
    """As ``folded_letters``, and decimal digits stand for themselves."""
    table = folded_letters().copy()
    digits = [i for i in range(0x110000) if chr(i).isdecimal()]
    table[digits] = digits
    return table
