"""Row-level cleansing steps.

Each step is a projection or filter made of built-in column expressions, so
it runs inside whole-stage generated code with no shuffle, and chains of
steps collapse into a single projection under Catalyst.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import codes
from strata.functions.dates import parse_int_date
from strata.functions.keys import ColumnLike, col, nk, trim_spaces
from strata.functions.measures import derived_unit_price, repaired_amount
from strata.functions.text import from_position, remove_chars
from strata.functions.text import strip_prefix as strip_prefix_expr


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows without a business key."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip U+0020 spaces at both ends of ``cols``; tabs and no-break spaces stay."""
    return df.withColumns({c: trim_spaces(c) for c in cols})


def decode_codes(df: DataFrame, column: str, mapping: Mapping[str, str], default: str) -> DataFrame:
    """Replace a code column with its label; NULL and unknown codes take ``default``."""
    return df.withColumn(column, codes.decode(column, dict(mapping), default))


def normalize_synonyms(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Map known spellings; other values pass through untrimmed."""
    return df.withColumn(column, codes.normalize_synonyms(column, dict(mapping)))


def split_composite_key(df: DataFrame, column: str, prefix_name: str, prefix_len: int = 5) -> DataFrame:
    """Split ``BK-RD-FR-0100000`` into a category id ``BK_RD`` and product number ``FR-0100000``.

    The first ``prefix_len`` characters, '-' replaced by '_', become
    ``prefix_name``; characters from ``prefix_len + 2`` on replace ``column``
    ('' when the key is shorter).
    """
    c = F.col(column)
    return df.withColumns(
        {
            prefix_name: F.replace(F.substring(c, 1, prefix_len), F.lit("-"), F.lit("_")),
            column: from_position(c, prefix_len + 2),
        }
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with defaults, keeping each column's type."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    )


def truncate_to_date(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the time of day."""
    return df.withColumns({c: F.col(c).cast("date") for c in cols})


def parse_int_dates(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Turn ``yyyyMMdd`` integer columns into dates (see ``parse_int_date``)."""
    return df.withColumns({c: parse_int_date(c, strict) for c in cols})


def repair_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Repair amount and unit price together, both from the original values."""
    return df.withColumns(
        {
            amount: repaired_amount(amount, qty, price),
            price: derived_unit_price(amount, qty, price),
        }
    )


def strip_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` in any case."""
    return df.withColumn(column, strip_prefix_expr(column, prefix))


def remove_separators(df: DataFrame, column: str, chars: str = "-") -> DataFrame:
    """Remove every separator character from a key."""
    return df.withColumn(column, remove_chars(column, chars))


def null_future_dates(df: DataFrame, column: str, as_of: dt.date) -> DataFrame:
    """Set dates after ``as_of`` to NULL; very old dates stay."""
    c = F.col(column)
    return df.withColumn(column, F.when(c <= F.lit(as_of), c))


def prefer_source(primary: ColumnLike, fallback: ColumnLike, unknown: str, missing: str) -> Column:
    """``primary`` unless it reads ``unknown`` (ignoring case and trailing spaces), then ``fallback``, then ``missing``."""
    p = col(primary)
    return F.when(nk(p) != unknown.upper(), p).otherwise(F.coalesce(col(fallback), F.lit(missing)))


def conform_columns(df: DataFrame, renames: Sequence[tuple[str, str]]) -> DataFrame:
    """Select, order and rename columns to their published names."""
    return df.select(*[F.col(src).alias(dst) for src, dst in renames])


def stamp_load_time(df: DataFrame, load_ts: dt.datetime, name: str = "dwh_create_date") -> DataFrame:
    """Add the load timestamp, the same literal for every row of a run."""
    return df.withColumn(name, timestamp_literal(load_ts))


def timestamp_literal(ts: dt.datetime) -> Column:
    """A zone-free timestamp literal, independent of the session time zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def repair_amount(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Repair only the amount (see ``repaired_amount``).

    To repair amount and price, use :func:`repair_measures`: chaining this
    with :func:`derive_unit_price` would derive the price from the
    already repaired amount.
    """
    return df.withColumn(amount, repaired_amount(amount, qty, price))


def derive_unit_price(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Repair only the unit price from ``amount`` / ``qty`` (see ``derived_unit_price``)."""
    return df.withColumn(price, derived_unit_price(amount, qty, price))
