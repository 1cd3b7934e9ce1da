"""String keys and spelling normalisation.

The source systems compare strings case-insensitively and ignore trailing
spaces. Spark compares bytes, so every join, grouping, window partition and
check on a text key goes through :func:`nk`. Only U+0020 spaces are removed:
tabs, no-break spaces and accents stay significant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nk(c: ColumnLike) -> Column:
    """Normalised key: upper-cased, trailing spaces removed (leading kept)."""
    return F.upper(F.rtrim(col(c)))


def code(c: ColumnLike) -> Column:
    """Code value: spaces trimmed at both ends, upper-cased."""
    return F.upper(F.trim(col(c)))


def trim_spaces(c: ColumnLike) -> Column:
    """Remove U+0020 spaces at both ends; other white space is kept."""
    return F.trim(col(c))


def has_edge_spaces(c: ColumnLike) -> Column:
    """True when a value starts or ends with a U+0020 space; NULL never fails."""
    c = col(c)
    return c.isNotNull() & (c != F.trim(c))

