"""The layers of one warehouse run as DataFrames, built lazily and once."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from strata.plans import gold, silver


class Layers:
    """Bronze tables in, silver and gold computed on first use.

    ``as_of`` is the run date (future birthdates are cleared against it) and
    ``load_ts`` the timestamp stamped on every silver row.
    """

    def __init__(
        self,
        bronze: dict[str, DataFrame],
        as_of: dt.date = silver.RUN_DATE,
        load_ts: dt.datetime = silver.LOAD_TS,
    ):
        self.bronze = bronze
        self.as_of = as_of
        self.load_ts = load_ts

    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        return silver.build_silver(self.bronze, self.as_of, self.load_ts)

    @cached_property
    def star(self) -> gold.Star:
        return gold.build_star(self.silver)

    @cached_property
    def attributes(self) -> gold.Attributes:
        return gold.Attributes(self.silver)

    def star_sales(self, customer_columns=None, product_columns=None, ranks=None) -> DataFrame:
        return self.attributes.star_sales(customer_columns, product_columns, ranks)
