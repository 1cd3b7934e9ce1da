"""Code lists of the source systems and the labels the warehouse publishes.

The labels, including the two spellings of "unknown" ('n/a' for marital
status, 'N/A' elsewhere), are the values downstream consumers see, so they
must be kept exactly as written here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.keys import ColumnLike, code, col

# CRM marital status codes -> label; anything else is 'n/a'.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
MARITAL_STATUS_UNKNOWN = "n/a"

# CRM gender codes -> label; anything else is 'N/A'.
CRM_GENDER = {"F": "Female", "M": "Male"}
GENDER_UNKNOWN = "N/A"

# CRM product line codes -> label; anything else is 'N/A'.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}
PRODUCT_LINE_UNKNOWN = "N/A"

# ERP gender spellings -> label; anything else is 'N/A'.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# ERP country spellings -> country name; anything else passes through untouched.
COUNTRY = {"DE": "Germany", "GERMANY": "Germany", "US": "United States", "USA": "United States"}

# Fallback when neither source knows a customer's gender.
NO_GENDER = "n/a"


def _label_chain(c: ColumnLike, mapping: dict[str, str], otherwise: Column) -> Column:
    key = code(c)
    by_label: dict[str, list[str]] = {}
    for raw, label in mapping.items():
        by_label.setdefault(label, []).append(raw)
    expr = None
    for label, raws in by_label.items():
        cond = key.isin(raws)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return otherwise if expr is None else expr.otherwise(otherwise)


def decode(c: ColumnLike, mapping: dict[str, str], default: str) -> Column:
    """Map ``code(c)`` through ``mapping``; NULL, blank and unknown codes take ``default``."""
    return _label_chain(c, mapping, F.lit(default))


def normalize_synonyms(c: ColumnLike, mapping: dict[str, str]) -> Column:
    """Map known spellings; anything else, blanks and NULL included, is returned as given."""
    return _label_chain(c, mapping, col(c))
