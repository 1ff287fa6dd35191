"""Lenient numeric reads of text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A cast alone would also take '3d', '0x1p3' and 'Infinity'.
DECIMAL = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)$"


def parse_decimal(col: Column | str, dtype: str = "float") -> Column:
    """Read trimmed text as a decimal number of ``dtype``; bad text gives null.

    ``'3'``, ``'3.0'`` and ``' 3 '`` read as 3, ``'NaN'`` as NaN, and empty,
    null or other text (``'n/a'``, ``'x'``) as null.  ``try_cast`` keeps the
    job from failing on dirty cells under ANSI mode.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(DECIMAL), c.try_cast(dtype))


def is_finite(col: Column | str) -> Column:
    """True when the value is a number other than NaN and the infinities."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_blank(col: Column | str) -> Column:
    """True for null text or text that is empty after trimming blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.trim(c) == "")


def integer_text(col: Column | str) -> Column:
    """Read decimal text such as ``'15'`` as a whole number (bigint)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c).try_cast("decimal(38,0)").try_cast("bigint")
