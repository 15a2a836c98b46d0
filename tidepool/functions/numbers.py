"""Number rendering and hashing building blocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCI = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def decimal_text(col: Column) -> Column:
    """A double as plain decimal text that reads back as the same number,
    always with a fractional digit ('12.5', '-0.25', '3.0', '0.00001').

    Spark renders doubles with round-tripping digits but switches to
    scientific notation outside [1e-3, 1e7); that form is expanded here.
    """
    text = col.cast("string")
    sign = F.regexp_extract(text, _SCI, 1)
    digits = F.concat(F.regexp_extract(text, _SCI, 2),
                      F.regexp_replace(F.regexp_extract(text, _SCI, 3), "0+$", ""))
    exp = F.regexp_extract(text, _SCI, 4)
    int_len = exp.try_cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), int_len), "0")
    frac = F.regexp_replace(F.substr(padded, int_len + 1), "0+$", "")
    large = F.concat(sign, F.substr(padded, F.lit(1), int_len), F.lit("."),
                     F.when(frac == "", F.lit("0")).otherwise(frac))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -int_len), digits)
    return (F.when(~text.rlike(_SCI), text)
            .when(int_len > 0, large)
            .otherwise(small))


def bucket(col: Column, buckets: int) -> Column:
    """Hash bucket of a string: Spark's 32-bit Murmur3 (seed 42) of its
    UTF-8 bytes, taken modulo ``buckets`` and made non-negative."""
    return F.pmod(F.hash(col), F.lit(buckets))
