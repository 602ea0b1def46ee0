"""Text columns: normalising, matching, recoding and parsing numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_key(c: str | Column) -> Column:
    """Trimmed, upper-case form used to compare labels regardless of blanks and case."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def blank_to_null(c: Column) -> Column:
    """Null for null or all-blank text, the trimmed text otherwise."""
    t = F.trim(c)
    return F.when(t != "", t)


def contains_ci(c: str | Column, text: str) -> Column:
    """Case-insensitive substring test (a literal, not a pattern)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(col).contains(text.lower())


def equals_ci(c: str | Column, text: str) -> Column:
    """Equality after trimming both sides and ignoring case (inner blanks must match)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col)) == F.lit(text.strip().lower())


def strip_code_letters(c: str | Column) -> Column:
    """Remove trailing letters from a code; codes made only of letters keep their text.

    Trailing blanks are removed first.
    """
    col = F.rtrim(F.col(c) if isinstance(c, str) else c)
    stripped = F.regexp_replace(col, r"[A-Za-z]+$", "")
    return F.when(stripped == "", col).otherwise(stripped)


def parse_grouped_number(c: str | Column) -> Column:
    """Text with thousands separators to double; null when not a number."""
    col = F.col(c) if isinstance(c, str) else c
    return F.replace(F.trim(col), F.lit(","), F.lit("")).try_cast("double")


def recode(c: str | Column, mapping: dict, dtype: str = "int") -> Column:
    """Dictionary recode; values outside the dictionary (and null) become null."""
    col = F.col(c) if isinstance(c, str) else c
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col).cast(dtype)


def threshold_bucket(c: str | Column, cut: float, above: str, at_or_below: str) -> Column:
    """Two named buckets split by a strict ``>``; null input stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col > cut, F.lit(above)).when(col <= cut, F.lit(at_or_below))
