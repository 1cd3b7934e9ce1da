"""Sales measure repair.

Both repairs read the *original* amount, quantity and price, so they must be
evaluated side by side in one projection, never chained with ``withColumn``.
Arithmetic runs in 64 bits so that a bad row cannot overflow the comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.keys import ColumnLike, col


def expected_amount(qty: ColumnLike, price: ColumnLike) -> Column:
    """Quantity times the absolute unit price (NULL if either is NULL)."""
    return col(qty).cast("bigint") * F.abs(col(price).cast("bigint"))


def repaired_amount(amount: ColumnLike, qty: ColumnLike, price: ColumnLike) -> Column:
    """Replace a NULL, non-positive or inconsistent amount with quantity x |price|.

    When the comparison is unknown because quantity or price is NULL, a
    positive amount is kept.
    """
    a = col(amount)
    expected = expected_amount(qty, price)
    needs_repair = a.isNull() | (a <= 0) | (a.cast("bigint") != expected)
    return F.when(needs_repair, expected).otherwise(a).cast("int")


def derived_unit_price(amount: ColumnLike, qty: ColumnLike, price: ColumnLike) -> Column:
    """Replace a NULL or non-positive price with original amount / quantity, truncated.

    Integer division truncates toward zero; a zero or NULL quantity gives NULL.
    """
    p = col(price)
    q = col(qty)
    derived = int_div(col(amount), q)
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p).cast("int")


def int_div(a: ColumnLike, b: ColumnLike) -> Column:
    """Integer division truncating toward zero; NULL when the divisor is 0 or NULL."""
    a64, b64 = col(a).cast("bigint"), col(b).cast("bigint")
    return F.when(b64 != 0, (a64 - a64 % b64) / b64).cast("bigint")
