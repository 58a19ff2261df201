"""Numeric text recognition and rounding casts.

Numeric text is an optional '-', ASCII digits, and optionally '.' followed by
more digits; nothing else is accepted, not even surrounding spaces. Values are
rounded half away from zero to the target scale; a value that does not fit the
target type after rounding yields NULL from these helpers, so callers can tell
"malformed or overflowing" apart from "absent".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def is_numeric_text(text: Column) -> Column:
    """True when ``text`` is numeric text; NULL when ``text`` is NULL."""
    return text.rlike(NUMERIC_TEXT)


def to_long(text: Column) -> Column:
    """Round numeric text half away from zero to BIGINT; NULL if malformed or too large.

    Whole numbers take the direct integer cast. Text with a fraction (such as
    ``2015.0`` or ``6.5``), which that cast rejects, goes through DECIMAL(38,0):
    string-to-decimal casts round half up (away from zero). The numeric-text
    check comes first, so the casts never see spaces, signs or exponents they
    would otherwise accept.
    """
    whole = text.try_cast("bigint")
    rounded = text.try_cast("decimal(38,0)").try_cast("bigint")
    return F.when(is_numeric_text(text), F.coalesce(whole, rounded))


def to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Round numeric text half away from zero to DECIMAL(precision, scale); NULL if it does not fit."""
    return F.when(is_numeric_text(text), text.try_cast(f"decimal({precision},{scale})"))
