"""Column expressions over whole texts, evaluated by Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_hashes(text: str) -> Column:
    """Hashes of the lower-cased words of a text column, in order; empty for null."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def plain_word_hashes(text: str) -> Column:
    """The same for words of letters and digits only, which punctuation parts too."""
    parts = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\xA9\xAB\xBB\u2010-\u203A]+")
    return F.transform(F.array_remove(parts, ""), lambda w: F.xxhash64(w))


def positions(array: str, length: int, step: int = 1) -> Column:
    """One row for each ``step``-th position that leaves ``length`` entries to the end."""
    return F.explode(F.expr(f"if(size({array}) >= {length}, sequence(0, size({array}) - {length}, {step}), array())"))
