"""Warehouse storage: layers as catalog databases, tables replaced safely.

Parquet has no transactions, and truncating a table before loading it loses
the old contents if the load fails. So a refresh never writes over the
table readers use:

1. the new contents are written to a fresh *version* table
   (``<layer db>.<table>__<run id>``), with the row count observed during the
   write itself (no second pass);
2. the version is validated (schema, row count, optional checks);
3. only then the reader-facing name, a catalog view, is repointed to the new
   version in one ``CREATE OR REPLACE VIEW`` statement.

Readers see either the old or the new contents, never a half-written table,
and a failed load keeps the previous version. A refresh never removes
versions; :meth:`Warehouse.expire_versions` does, as a step of its own.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold")
_VERSION_PROPERTY = "strata.version"
_RELEASE_PROPERTY = "strata.release"


class ValidationError(RuntimeError):
    """A staged table failed validation; the published table was left unchanged."""


def new_run_id() -> str:
    """Sortable, unique id of one run: UTC time plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    return f"{now}_{uuid.uuid4().hex[:8]}"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Warehouse:
    """Bronze, silver and gold databases named ``<name>_<layer>`` in the session catalog."""

    def __init__(self, spark: SparkSession, name: str = "dwh", run_id: str | None = None):
        self.spark = spark
        self.name = name
        self.run_id = run_id or new_run_id()
        self._written: dict[str, list[str]] = {}

    def database(self, layer: str) -> str:
        if layer not in LAYERS and not layer.isidentifier():
            raise ValueError(f"bad layer name: {layer}")
        return f"{self.name}_{layer}"

    def ensure_layer(self, layer: str) -> str:
        db = self.database(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        return db

    def qualified(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(layer, table))

    def table(self, layer: str, table: str) -> DataFrame:
        """The published contents of a table."""
        return self.spark.table(self.qualified(layer, table))

    def current_version(self, layer: str, table: str) -> str | None:
        """The version table behind a published name, or None."""
        if not self.exists(layer, table):
            return None
        props = self.properties(layer, table)
        if release := props.get(_RELEASE_PROPERTY):
            return self.properties(layer, release).get(f"{_VERSION_PROPERTY}.{table}")
        return props.get(_VERSION_PROPERTY)

    def properties(self, layer: str, view: str) -> dict[str, str]:
        """The catalog properties of a view."""
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, view)}").collect()}

    # -- writing ---------------------------------------------------------

    def stage(self, df: DataFrame, layer: str, table: str, schema: StructType | None = None) -> tuple[str, int]:
        """Write ``df`` to a new version table; return its name and row count."""
        db = self.ensure_layer(layer)
        # A run may replace one table several times; each write gets its own version.
        written = self._written.setdefault(f"{db}.{table}", [])
        n = len(written) + 1
        version = f"{db}.{table}__{self.run_id}" + (f"_{n}" if n > 1 else "")
        written.append(version)
        data = conform(df, schema) if schema is not None else df
        seen = Observation(f"stage_{layer}_{table}_{self.run_id}")
        data.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("parquet").saveAsTable(version)
        return version, int(seen.get["rows"])

    def validate(
        self,
        version: str,
        rows: int,
        schema: StructType | None = None,
        check: Callable[[DataFrame, int], None] | None = None,
    ) -> None:
        """Raise ``ValidationError`` unless the staged version is complete and well-formed."""
        staged = self.spark.table(version)
        if schema is not None:
            got = [(f.name, f.dataType.simpleString()) for f in staged.schema.fields]
            want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
            if got != want:
                raise ValidationError(f"{version}: schema {got} != {want}")
        stored = staged.count()
        if stored != rows:
            raise ValidationError(f"{version}: wrote {rows} rows but {stored} are stored")
        if check is not None:
            check(staged, rows)

    def publish(
        self,
        layer: str,
        table: str,
        version: str,
        comments: Mapping[str, str] | None = None,
        description: str | None = None,
        *,
        columns: list[str] | None = None,
        where: str | None = None,
    ) -> None:
        """Point the reader-facing name at ``version`` (one catalog statement).

        ``columns`` and ``where`` publish a projection or subset of the
        version, such as the accepted rows of a staged parse.
        """
        staged = self.spark.table(version)
        cols = columns or [f.name for f in staged.schema.fields]
        select = ", ".join(f"`{c}`" for c in cols)
        query = f"SELECT {select} FROM {version}" + (f" WHERE {where}" if where else "")
        for added in self._additions(layer, table):
            query += f" UNION ALL SELECT {select} FROM {added}"
        self.publish_view(layer, table, query, cols, comments, description, {_VERSION_PROPERTY: version})

    def publish_release(
        self, layer: str, release: str, versions: Mapping[str, str],
        comments: Mapping[str, Mapping[str, str]], descriptions: Mapping[str, str],
    ) -> None:
        """Point several reader-facing names at their new ``versions`` in one catalog statement.

        The names are views over the view ``release``, which holds each table's
        rows as a struct column of its own. Replacing it switches them all, so
        readers never join an old table to a new one. A query on one of them
        scans only that table's version, with its filters and columns.
        """
        kinds = {t: self.spark.table(v).schema for t, v in versions.items()}
        held = lambda t: "struct(" + ", ".join(f"`{c}`" for c in kinds[t].names) + ")"
        none = lambda t: f"CAST(NULL AS {kinds[t].simpleString()})"
        query = " UNION ALL ".join(
            f"SELECT '{t}' AS table_name, " + ", ".join(f"{held(t) if other == t else none(other)} AS `{other}`" for other in versions) + f" FROM {v}"
            for t, v in versions.items()
        )
        marks = {f"{_VERSION_PROPERTY}.{t}": v for t, v in versions.items()}
        name = self.publish_view(layer, release, query, ["table_name", *versions], properties=marks)
        for t, kind in kinds.items():  # only the first release has to make them
            if not self.exists(layer, t) or self.properties(layer, t).get(_RELEASE_PROPERTY) != release or self.table(layer, t).columns != kind.names:
                select = ", ".join(f"`{t}`.`{c}`" for c in kind.names)
                self.publish_view(layer, t, f"SELECT {select} FROM {name} WHERE table_name = '{t}'", kind.names, comments[t], descriptions[t], {_RELEASE_PROPERTY: release})

    def _additions(self, layer: str, table: str) -> list[str]:
        found = self.spark.sql(f"SHOW VIEWS IN {self.ensure_layer(layer)} LIKE '{table}__with_*'").collect()
        return sorted(self.qualified(layer, r["viewName"]) for r in found)

    def extend_table(self, layer: str, table: str, name: str, query: str, columns: list[str]) -> None:
        """Add the rows of ``query`` to what readers of ``layer.table`` see, now and after every refresh.

        ``name`` tells additions apart; one that exists already stays as it is.
        """
        added = f"{table}__with_{name}"
        if self.exists(layer, added):
            return
        self.publish_view(layer, added, query, columns)
        version = self.current_version(layer, table)
        if version:
            self.publish(layer, table, version, columns=columns)
        elif not self.exists(layer, table):
            self.publish_view(layer, table, f"SELECT * FROM {self.qualified(layer, added)}", columns)

    def publish_view(
        self,
        layer: str,
        name: str,
        query: str,
        columns: list[str],
        comments: Mapping[str, str] | None = None,
        description: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> str:
        """Create or replace the view ``layer.name`` over ``query``, with column descriptions.

        ``columns`` names the query's output columns in order. Returns the
        view's qualified name.
        """
        self.ensure_layer(layer)
        col_list = ", ".join(
            f"`{c}` COMMENT {_quote(comments[c])}" if comments and c in comments else f"`{c}`" for c in columns
        )
        comment = f" COMMENT {_quote(description)}" if description else ""
        props = ""
        if properties:
            props = " TBLPROPERTIES (" + ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items()) + ")"
        qualified = self.qualified(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {qualified} ({col_list}){comment}{props} AS {query}")
        return qualified

    def refresh_table(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        schema: StructType | None = None,
        *,
        check: Callable[[DataFrame, int], None] | None = None,
        comments: Mapping[str, str] | None = None,
        description: str | None = None,
    ) -> int:
        """Replace a table's contents: stage, validate, then repoint. Returns the row count.

        Running it again with the same input gives the same table: rows are
        never appended to an earlier version.
        """
        version, rows = self.stage(df, layer, table, schema)
        self.validate(version, rows, schema, check)
        self.publish(layer, table, version, comments, description)
        return rows

    def stored_versions(self, layer: str, table: str) -> list[str]:
        """Versions of a table that this run wrote and that are still stored, oldest first."""
        written = self._written.get(self.qualified(layer, table), [])
        return [v for v in written if self.spark.catalog.tableExists(v)]

    def expire_versions(self, layer: str, table: str, keep: int = 2) -> list[str]:
        """Delete a table's older versions with their files, so that ``keep`` are left; returns those deleted.

        The version that readers see always stays and counts as one of them.
        Only versions that this run wrote are touched: other runs may still
        be reading or checking theirs.
        """
        if keep < 1:
            raise ValueError("the current version cannot be expired")
        current = self.current_version(layer, table)
        former = [v for v in self.stored_versions(layer, table) if v != current]
        expired = former[: max(len(former) - (keep - 1), 0)]
        for version in expired:
            self.spark.sql(f"DROP TABLE {version}")
        return expired

    def append_table(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: list[str] | None = None,
        defaults: Mapping[str, Column] | None = None,
    ) -> int:
        """Insert rows by column name into a plain (unversioned) table, creating it if needed.

        Columns missing from ``df`` get their value in ``defaults`` (such as
        the load time), else NULL; a column that the table lacks is an error.
        Used for logs and streaming sinks, which only ever grow;
        ``partition_by`` (on creation) lets readers of one batch prune the others.
        """
        for column, value in (defaults or {}).items():
            if column not in df.columns:
                df = df.withColumn(column, value)
        name = self.qualified(layer, table)
        self.ensure_layer(layer)
        seen = Observation(f"append_{layer}_{table}_{uuid.uuid4().hex[:8]}")
        if self.spark.catalog.tableExists(name):
            target = self.spark.table(name).schema
            if unknown := set(df.columns) - set(target.names):
                raise ValueError(f"{name} has no columns {sorted(unknown)}")
            data = df.select(
                *[
                    (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in target.fields
                ]
            )
            data.observe(seen, F.count(F.lit(1)).alias("rows")).write.insertInto(name)
        else:
            writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("parquet")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.saveAsTable(name)
        return int(seen.get["rows"])

    def scan_table(self, layer: str, table: str, cols: list[str] | None = None, where: str | None = None) -> DataFrame:
        """Read a published table with optional filter and projection (pushed to the scan)."""
        df = self.table(layer, table)
        if where:
            df = df.where(where)
        return df.select(*cols) if cols else df
