"""Text expressions for key repair and length checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.keys import ColumnLike, col


def strip_prefix(c: ColumnLike, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any case; other values are unchanged."""
    c = col(c)
    return F.when(
        F.upper(F.substring(c, 1, len(prefix))) == prefix.upper(),
        F.substring(c, len(prefix) + 1, 1 << 30),
    ).otherwise(c)


def remove_chars(c: ColumnLike, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(col(c), chars, "")


def code_points(c: ColumnLike) -> Column:
    """Length in Unicode code points, spaces included."""
    return F.char_length(col(c))


def from_position(c: ColumnLike, start: int) -> Column:
    """Characters from 1-based ``start`` to the end; '' when the text is shorter."""
    return F.substring(col(c), start, 1 << 30)
