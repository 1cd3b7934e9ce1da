"""Gold layer: the customer and product dimensions around the sales fact.

Dimensions are numbered with dense surrogate keys (1..N) and come back
checkpointed, so the fact's lookups read them from reliable storage with a
known size (see ``operators.joins``). Reports need no surrogate keys: they read
the sales lines with the attributes of both dimensions (:class:`Attributes`),
one join for each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import codes
from strata.functions.keys import nk
from strata.operators.cleanse import conform_columns, prefer_source
from strata.operators.dimensional import (
    assign_surrogate_key,
    current_versions,
    enrich_left,
    lookup_surrogate_keys,
    star_join,
)
from strata.operators.joins import DEFAULT_MAX_BROADCAST_BYTES
from strata.operators.ranking import Spellings, spelling_ranks
from strata.plans.concurrent import run_all
from strata.session import checkpoint_dir

CUSTOMER_COLUMNS = [
    ("customer_key", "customer_key"),
    ("cst_id", "customer_id"),
    ("cst_key", "customer_number"),
    ("cst_firstname", "first_name"),
    ("cst_lastname", "last_name"),
    ("cntry", "country"),
    ("cst_marital_status", "marital_status"),
    ("gender", "gender"),
    ("bdate", "birthdate"),
    ("cst_create_date", "create_date"),
]

PRODUCT_COLUMNS = [
    ("product_key", "product_key"),
    ("prd_id", "product_id"),
    ("prd_key", "product_number"),
    ("prd_nm", "product_name"),
    ("cat_id", "category_id"),
    ("cat", "category"),
    ("subcat", "subcategory"),
    ("maintenance", "maintenance"),
    ("prd_cost", "cost"),
    ("prd_line", "product_line"),
    ("prd_start_dt", "start_date"),
]


# Together these tell the sales lines of one customer, or of one product, apart.
SALES_LINE = ["sls_ord_num", "sls_prd_key", "sls_cust_id"]


def _conform(df: DataFrame, name: str, without: str | None = None) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.GOLD[name].fields if f.name != without])


def enriched_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers with ERP birthdate, gender and country; repeated ERP ids multiply rows."""
    df = enrich_left(customers, demographics, nk("cst_key"), nk("cid"), ["bdate", "gen"])
    df = enrich_left(df, locations, nk("cst_key"), nk("cid"), ["cntry"])
    return df.withColumn(
        "gender", prefer_source("cst_gndr", "gen", codes.NO_GENDER, codes.NO_GENDER)
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension, numbered by customer id (ties broken on every column)."""
    df = enriched_customers(customers, demographics, locations)
    order = [
        F.col(c).asc_nulls_first()
        for c in ("cst_id", "cst_key", "cntry", "bdate", "gender", "cst_firstname", "cst_lastname")
    ]
    df = assign_surrogate_key(df, "customer_key", order)
    return _conform(conform_columns(df, CUSTOMER_COLUMNS), "dim_customers")


def current_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Open product versions with their category columns (a repeated category id doubles rows)."""
    df = current_versions(products, "prd_end_dt")
    return enrich_left(df, categories, nk("cat_id"), nk("id"), ["cat", "subcat", "maintenance"])


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current-product dimension, numbered by start date then product number."""
    df = current_products(products, categories)
    order = [
        F.col("prd_start_dt").asc_nulls_first(),
        nk("prd_key").asc_nulls_first(),
        *[
            F.col(c).asc_nulls_first()
            for c in ("prd_key", "prd_id", "cat_id", "cat", "subcat", "maintenance", "prd_nm", "prd_cost", "prd_line")
        ],
    ]
    df = assign_surrogate_key(df, "product_key", order)
    return _conform(conform_columns(df, PRODUCT_COLUMNS), "dim_products")


def keyed_fact(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    *,
    products_rows: int | None = None,
    customers_rows: int | None = None,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Sales fact rows that still carry the lines' natural keys (``sls_prd_key``, ``sls_cust_id``).

    Lines are never dropped: no match gives a NULL key, and a natural key
    present in several dimension rows multiplies the line. Facts point at
    the *current* product version whatever the order date.
    """
    df = lookup_surrogate_keys(
        sales,
        [
            (products, nk("sls_prd_key"), nk("product_number"), "product_key", products_rows),
            (customers, F.col("sls_cust_id"), F.col("customer_id"), "customer_key", customers_rows),
        ],
        max_broadcast_bytes,
        SALES_LINE,
    )
    return df.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        "sls_prd_key",
        "sls_cust_id",
    )


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    *,
    products_rows: int | None = None,
    customers_rows: int | None = None,
) -> DataFrame:
    """Sales fact at line grain with the dimensions' surrogate keys (the published columns)."""
    keyed = keyed_fact(sales, products, customers, products_rows=products_rows, customers_rows=customers_rows)
    return _conform(keyed, "fact_sales")


STAR_CUSTOMER_COLUMNS = ["customer_id", "customer_number", "country", "gender"]
STAR_PRODUCT_COLUMNS = ["product_number", "product_name", "category", "subcategory", "product_line"]


class Attributes:
    """What reports show of customers and current products, without surrogate keys.

    Both are checkpointed, so their size is known and each is computed once.
    """

    def __init__(self, silver: dict[str, DataFrame]):
        customers = enriched_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
        products = current_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
        checkpoint_dir(customers.sparkSession)

        def stored(df: DataFrame, columns: list[tuple[str, str]], name: str) -> tuple[DataFrame, int]:
            df = _conform(conform_columns(df, columns[1:]), name, without=columns[0][1]).checkpoint()
            return df, df.count()

        (self.customers, self.customers_rows), (self.products, self.products_rows) = run_all([
            lambda: stored(customers, CUSTOMER_COLUMNS, "dim_customers"), lambda: stored(products, PRODUCT_COLUMNS, "dim_products"),
        ])
        self._lines = silver["crm_sales_details"]
        self._repeated: dict[str, tuple[DataFrame, int]] = {}
        self._ranks: dict[str, Spellings] = {}

    def spelling_ranks(self, *columns: str) -> dict[str, Spellings]:
        """Ranked spellings of attributes; :meth:`star_sales` adds the numbers of those asked for."""
        missing = [c for c in columns if c not in self._ranks]
        found = run_all([lambda c=c: spelling_ranks(self.customers if c in self.customers.columns else self.products, c) for c in missing])
        self._ranks |= dict(zip(missing, found, strict=True))
        return {c: self._ranks[c] for c in columns}

    def _repeated_keys(self, dim: DataFrame, key: Column, name: str) -> tuple[DataFrame, int]:
        """The keys that several rows of a dimension hold, once for each such row, and their number."""
        if name not in self._repeated:
            held = dim.select(key.alias(name)).where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
            keys = held.select(name, F.explode(F.sequence(F.lit(1).cast("bigint"), "_rows"))).select(name).checkpoint()
            self._repeated[name] = keys, keys.count()
        return self._repeated[name]

    def _unusual_customers(self) -> tuple[DataFrame, int]:
        """The ids that do not have exactly one customer row: ``_unknown`` ones on sales lines, and repeated ones as often as they occur."""
        if "unusual" not in self._repeated:
            bought = self._lines.select(F.col("sls_cust_id").alias("_id")).where("_id IS NOT NULL").distinct()
            unknown = bought.join(self.customers, F.col("_id") == F.col("customer_id"), "left_anti").select("_id", F.lit(True).alias("_unknown"))
            repeated = self._repeated_keys(self.customers, F.col("customer_id"), "customer_id")[0].select("customer_id", F.lit(False))
            ids = unknown.union(repeated).checkpoint()
            self._repeated["unusual"] = ids, ids.count()
        return self._repeated["unusual"]

    def _customer_side(self, columns: list[str], ranks: dict[str, Spellings] | None) -> tuple[DataFrame, Column, Column, list[str], int]:
        line_key, here = F.col("sls_cust_id"), [r for c, r in (ranks or {}).items() if c in self.customers.columns]
        if columns == ["customer_id"] and not here:
            ids, rows = self._unusual_customers()
            return ids, line_key, F.col("_id"), ["_unknown"], rows
        return self._side(self.customers, self.customers_rows, line_key, F.col("customer_id"), "customer_id", columns, here)

    def _product_side(self, columns: list[str], ranks: dict[str, Spellings] | None) -> tuple[DataFrame, Column, Column, list[str], int]:
        here = [r for c, r in (ranks or {}).items() if c in self.products.columns]
        return self._side(self.products, self.products_rows, nk("sls_prd_key"), nk("product_number"), "product_number", columns, here)

    def _side(self, dim: DataFrame, rows: int, line_key: Column, key: Column, name: str, columns: list[str], ranks: list[Spellings]) -> tuple[DataFrame, Column, Column, list[str], int]:
        if not columns and not ranks:
            dim, rows = self._repeated_keys(dim, key, name)
        for r in ranks:
            dim = r.attach(dim)
        return dim, line_key, key, [*columns, *(n for r in ranks for n in (r.rank, r.group))], rows

    def _sales(self, *sides: tuple[DataFrame, Column, Column, list[str], int]) -> DataFrame:
        """Sales lines under the names of the star, with the columns of ``sides`` and the lines' own keys."""
        df = star_join(self._lines, sides, SALES_LINE)
        shown = [c for side in sides for c in side[3]]
        known = F.when(F.col("_unknown"), F.lit(None)).otherwise(F.col("sls_cust_id")).alias("customer_id")
        return df.select(
            F.col("sls_ord_num").alias("order_number"), F.col("sls_order_dt").alias("order_date"),
            F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"),
            *(known if c == "_unknown" else c for c in shown), "sls_prd_key", "sls_cust_id",
        )

    def star_sales(
        self, customer_columns: list[str] | None = None, product_columns: list[str] | None = None, ranks: dict[str, Spellings] | None = None
    ) -> DataFrame:
        """Sales lines with attributes of their customer and product, and the numbers of the spellings in ``ranks``.

        No line is lost; a customer id or product number that several rows hold multiplies it, as in the fact.
        Ask for no columns of a dimension (``[]``) if none are needed: then only its repeated keys are joined,
        which are few, so the lines need not be shuffled for it. The same holds for ``["customer_id"]``, as the
        lines have the id: only repeated and unknown ids are joined.
        """
        return self._sales(
            self._customer_side(STAR_CUSTOMER_COLUMNS if customer_columns is None else customer_columns, ranks),
            self._product_side(STAR_PRODUCT_COLUMNS if product_columns is None else product_columns, ranks),
        ).drop("sls_prd_key", "sls_cust_id")

    def product_totals(
        self, totals: list[Column], columns: list[str], ranks: dict[str, Spellings] | None = None,
        by: dict[str, Column] | None = None, customer_columns: list[str] | None = None,
    ) -> DataFrame:
        """``totals`` of each product number's sales lines, and of each value of ``by``, with attributes of the product.

        The lines are summed up before the products are joined, so only the totals are shuffled for the join.
        Each row that holds a repeated product number gets the number's totals, as it would get its lines.
        """
        lines = self._sales(self._customer_side(customer_columns or [], None))
        summed = lines.groupBy(nk("sls_prd_key").alias("_product"), *(c.alias(n) for n, c in (by or {}).items())).agg(*totals)
        dim, _, key, shown, rows = self._product_side(columns, ranks)
        return star_join(summed, [(dim, "_product", key, shown, rows)]).drop("_product")

    def customer_totals(self, totals: list[Column], columns: list[str], ranks: dict[str, Spellings] | None = None) -> DataFrame:
        """``totals`` of each customer id's sales lines with attributes of the customer; see :meth:`product_totals`."""
        lines = self._sales(self._product_side([], None))
        summed = lines.groupBy("sls_cust_id").agg(*totals)
        return star_join(summed, [self._side(
            self.customers, self.customers_rows, F.col("sls_cust_id"), F.col("customer_id"), "customer_id", columns, list((ranks or {}).values()),
        )]).drop("sls_cust_id")


@dataclass
class Star:
    """The gold star schema of one run, with dimension sizes measured once."""

    dim_customers: DataFrame
    dim_products: DataFrame
    keyed_fact: DataFrame
    customers_rows: int
    products_rows: int

    @property
    def fact_sales(self) -> DataFrame:
        return _conform(self.keyed_fact, "fact_sales")


def build_star(silver: dict[str, DataFrame]) -> Star:
    """Both dimensions, then the fact, from one set of silver tables."""
    def customers_dimension() -> tuple[DataFrame, int]:
        dim = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
        return dim, dim.count()

    def products_dimension() -> tuple[DataFrame, int]:
        dim = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
        return dim, dim.count()

    (customers, customers_rows), (products, products_rows) = run_all([customers_dimension, products_dimension])
    fact = keyed_fact(
        silver["crm_sales_details"], products, customers,
        products_rows=products_rows, customers_rows=customers_rows,
    )
    return Star(customers, products, fact, customers_rows, products_rows)
