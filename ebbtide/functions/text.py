"""Text parsing and normalisation expressions.

All functions return Spark ``Column`` expressions built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers, optionally followed by a fraction of zeros ("45", "-1", "45.0").
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"
# Plain decimal numbers ("72.57", "4150.4439999999995", ".5", "12.").
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: str | Column, tokens: Iterable[str] = ("NA", "")) -> Column:
    """Trim U+0020 spaces; text equal to a null token (or blank) becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t.isin(list(tokens)) | (t == ""), F.lit(None).cast("string")).otherwise(t)


def whole_number_from_text(c: str | Column, tokens: Iterable[str] = ("NA", "")) -> Column:
    """Parse whole-number text to int; anything else (or an overflow) is NULL."""
    t = null_tokens_to_null(c, tokens)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), whole.try_cast("int")).otherwise(
        F.lit(None).cast("int"))


def decimal_from_text(c: str | Column, tokens: Iterable[str] = ("NA", "")) -> Column:
    """Parse plain decimal text to double; other text such as ``$12.50`` is NULL."""
    t = null_tokens_to_null(c, tokens)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")).otherwise(
        F.lit(None).cast("double"))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def normalize_text(c: str | Column) -> Column:
    """Lower-case and strip leading and trailing U+0020 spaces (tabs stay)."""
    return F.trim(F.lower(_col(c)))


def canonical_value(c: str | Column, synonyms: Mapping[str, str]) -> Column:
    """Replace each synonym with its canonical value; others and NULL pass."""
    x = _col(c)
    out = x
    for canonical in sorted(set(synonyms.values())):
        variants = sorted(k for k, v in synonyms.items() if v == canonical)
        out = F.when(x.isin(variants), F.lit(canonical)).otherwise(out)
    return out
