"""Golden cases for the column expressions: measure repair, integer dates, codes, keys, ages."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strata.functions import codes
from strata.functions.dates import age_in_years, int_date_problem, parse_int_date
from strata.functions.keys import nk
from strata.functions.measures import derived_unit_price, repaired_amount
from strata.functions.text import strip_prefix
from strata.operators import cleanse

# (amount, quantity, price) -> (repaired amount, repaired price)
MEASURES = [
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((0, 2, 10), (20, 10)),
    ((-20, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)),
    ((20, 2, -10), (20, 10)),
    ((30, 2, -10), (20, 15)),
    ((7, 2, None), (7, 3)),
    ((-7, 2, None), (None, -3)),
    ((20, 2, 0), (0, 10)),
    ((None, 2, None), (None, None)),
    ((None, 2, -10), (20, None)),
    ((20, 0, None), (20, None)),
    ((20, 0, 10), (0, 10)),
    ((20, None, 10), (20, 10)),
    ((20, -2, 10), (-20, 10)),
]


def test_measure_repair_truth_table(spark):
    df = spark.createDataFrame([m for m, _ in MEASURES], "a int, q int, p int")
    got = df.select(repaired_amount("a", "q", "p"), derived_unit_price("a", "q", "p")).collect()
    assert [tuple(r) for r in got] == [want for _, want in MEASURES]


DATES = [
    (20101229, dt.date(2010, 12, 29), None),
    (20240229, dt.date(2024, 2, 29), None),
    (0, None, "zero"),
    (5489, None, "bad_length"),
    (201012290, None, "bad_length"),
    (None, None, "null"),
    (20230230, None, "not_a_date"),
    (20231301, None, "not_a_date"),
    (20230100, None, "not_a_date"),
    (-2010122, None, "not_a_date"),
    (-201012, None, "bad_length"),
]


def test_single_repairs_and_why_they_must_not_be_chained(spark):
    df = spark.createDataFrame([(30, 2, -10)], "a int, q int, p int")
    together = cleanse.repair_measures(df, "a", "q", "p").first()
    chained = cleanse.derive_unit_price(cleanse.repair_amount(df, "a", "q", "p"), "a", "q", "p").first()
    assert (together.a, together.p) == (20, 15)
    assert (chained.a, chained.p) == (20, 10)


def test_integer_dates(spark):
    df = spark.createDataFrame([(d,) for d, _, _ in DATES], "d int")
    got = df.select(parse_int_date("d"), int_date_problem("d")).collect()
    assert [tuple(r) for r in got] == [(want, why) for _, want, why in DATES]


def test_strict_integer_dates_raise(spark):
    df = spark.createDataFrame([(20230230,)], "d int")
    with pytest.raises(PySparkException):
        df.select(parse_int_date("d", strict=True)).collect()


def test_codes_and_keys(spark):
    df = spark.createDataFrame([(" f",), ("m ",), ("Female",), (None,), ("",), ("x",)], "g string")
    got = [r[0] for r in df.select(codes.decode("g", codes.CRM_GENDER, codes.GENDER_UNKNOWN)).collect()]
    assert got == ["Female", "Male", "N/A", "N/A", "N/A", "N/A"]
    countries = spark.createDataFrame([("DE",), (" usa",), (" France",), ("",), (None,), ("germany ",)], "c string")
    got = [r[0] for r in countries.select(codes.normalize_synonyms("c", codes.COUNTRY)).collect()]
    assert got == ["Germany", "United States", " France", "", None, "Germany"]
    keys = spark.createDataFrame([("aw001 ",), (" AW001",), ("AW001\t",)], "k string")
    assert [r[0] for r in keys.select(nk("k")).collect()] == ["AW001", " AW001", "AW001\t"]
    ids = spark.createDataFrame([("NASAW1",), ("nasAW2",), ("AW3",), ("NA",)], "c string")
    assert [r[0] for r in ids.select(strip_prefix("c", "NAS")).collect()] == ["AW1", "AW2", "AW3", "NA"]


def test_ages_count_birthdays_on_their_date(spark):
    rows = [
        (dt.date(2000, 5, 10), dt.date(2020, 5, 9), 19),
        (dt.date(2000, 5, 10), dt.date(2020, 5, 10), 20),
        (dt.date(2000, 2, 29), dt.date(2021, 2, 28), 20),
        (dt.date(2000, 2, 29), dt.date(2021, 3, 1), 21),
        (None, dt.date(2021, 3, 1), None),
    ]
    df = spark.createDataFrame(rows, "b date, d date, want int")
    assert [(r[0], r[1]) for r in df.select(age_in_years("b", "d"), F.col("want")).collect()] == [(w, w) for *_, w in rows]
