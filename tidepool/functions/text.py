"""String building blocks shared by the parsers and text jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class for every character from U+0000 to U+0020: spaces, tabs
# and control characters, the set a Java-style trim removes.
_LOW = r"[\u0000- ]"

# A decimal number: optional sign, digits with an optional fraction, an
# optional exponent; NaN and Infinity (with an optional sign) also count.
DECIMAL_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"

# Characters after which a sentence ends.
SENTENCE_END = ".!?"


def trim_low(col: Column) -> Column:
    """Strip characters at or below U+0020 from both ends."""
    return F.regexp_replace(col, F.lit(f"^{_LOW}+|{_LOW}+\\z"), F.lit(""))


def split_fields(col: Column, delimiter: str = ",") -> Column:
    """Split on a literal delimiter, keeping empty fields (no quoting)."""
    escaped = "".join("\\" + c if not c.isalnum() else c for c in delimiter)
    return F.split(col, escaped, -1)


def field_at(fields: Column, index: int) -> Column:
    """Zero-based element, null when the array is too short."""
    return F.get(fields, index)


def is_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def to_double(text: Column) -> Column:
    """Parse a decimal number; null for anything that is not one."""
    return F.when(is_decimal(text), text.try_cast("double"))


def space_tokens(col: Column) -> Column:
    """Tokens of a text split on U+0020 only; empty tokens are dropped."""
    return F.filter(F.split(col, " ", -1), lambda t: t != "")


def hashtag_tokens(col: Column) -> Column:
    """Space-separated tokens that start with '#', exactly as written."""
    return F.filter(F.split(col, " ", -1), lambda t: t.startswith("#"))


def letter_tokens(col: Column) -> Column:
    """Maximal runs of Unicode letters, lower-cased."""
    return F.transform(F.regexp_extract_all(col, F.lit(r"\p{L}+"), 0), lambda t: F.lower(t))


def sentences(col: Column) -> Column:
    """Sentences of a text in order.

    The text is cut after every maximal run of '.', '!' and '?'; each piece
    is stripped of surrounding white space and empty pieces are dropped.
    """
    pieces = F.split(F.coalesce(col, F.lit("")), r"(?<=[.!?])(?![.!?])", -1)
    trimmed = F.transform(pieces, lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.filter(trimmed, lambda p: p != "")


def char_bigrams(col: Column) -> Column:
    """Overlapping two-code-point pieces; a one-character text gives itself."""
    pairs = F.regexp_extract_all(col, F.lit("(?s)(?=(..))."), 1)
    return (F.when(col.isNull(), F.lit(None))
            .when(F.length(col) == 1, F.array(col))
            .otherwise(pairs))


def utf8_text(col: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))
