"""Column expressions shared by every operator; all are Spark built-ins."""

from strata.functions.codes import decode, normalize_synonyms
from strata.functions.dates import age_in_years, int_date_problem, month_start, parse_int_date
from strata.functions.keys import code, has_edge_spaces, nk, trim_spaces
from strata.functions.measures import derived_unit_price, int_div, repaired_amount
from strata.functions.text import code_points, from_position, remove_chars, strip_prefix

__all__ = [
    "age_in_years",
    "code",
    "code_points",
    "decode",
    "derived_unit_price",
    "from_position",
    "has_edge_spaces",
    "int_date_problem",
    "int_div",
    "month_start",
    "nk",
    "normalize_synonyms",
    "parse_int_date",
    "remove_chars",
    "repaired_amount",
    "strip_prefix",
    "trim_spaces",
]
