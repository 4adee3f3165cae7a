"""Target tables in the Spark catalog, replaced atomically.

A target is an external Parquet table. Replacing its rows writes a new,
uniquely named folder and then points the table at it with
``ALTER TABLE ... SET LOCATION``: one catalog update, so readers see either
the old rows or the new ones, and a write that fails part-way (a NULL in a
required column, a failed cast, a lost executor beyond retries) leaves the old
rows in place. Old folders stay until the caller prunes them.

Names are ``catalog.schema.table``. The table lives in the session catalog in
the database ``<prefix><catalog>__<schema>``, so equal table names in two schemas
never collide. A catalog plugin of that name is refused: its tables keep their own
metadata, which a switch of the folder would bypass. The optional prefix keeps the tables of
one workspace apart from another's in a shared session catalog.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billflow.loads.table_registry import TableRegistry
from billflow.operators.conform import apply_defaults, conform_schema, enforce_not_null

REQUIRED_PROPERTY = "billflow.required_columns"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableName:
    catalog: str
    schema: str
    table: str

    @property
    def full(self) -> str:
        return f"{self.catalog}.{self.schema}.{self.table}"

    @classmethod
    def parse(cls, full: str) -> "TableName":
        catalog, schema, table = full.split(".")
        return cls(catalog, schema, table)


def _quote(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema)


class Warehouse:
    """Creates, reads, replaces and appends to target tables under ``root``.

    With ``lasting`` the tables are also recorded under ``root``, and those that an
    earlier process left there are found again.
    """

    def __init__(self, spark: SparkSession, root: str, database_prefix: str = "", lasting: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database_prefix = database_prefix
        self.registry = TableRegistry(spark, self.root) if lasting else None
        self._definitions: dict[TableName, dict] = {}
        if self.registry:
            self._restore()

    def _restore(self) -> None:
        """Enter the recorded tables into this session's catalog, as they are now."""
        for row in self.registry.tables():
            name = TableName(row.catalog, row.schema, row.table)
            self._ensure_database(name)
            # Drops a definition that this process may hold from before, never its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier(name)}")
            buckets = (row.buckets, row.bucket_columns) if row.buckets else None
            self._define(name, T.StructType.fromDDL(row.columns), row.location, row.required, buckets)
            self._definitions[name] = row.asDict()

    def _record(self, name: TableName, **changes) -> None:
        if self.registry:
            last = self._definitions.get(name, {"version": 0})
            new = {**last, **changes, "version": last["version"] + 1}
            self.registry.record(**new)
            self._definitions[name] = new

    # names and locations
    def identifier(self, name: TableName) -> str:
        if self.spark.conf.get(f"spark.sql.catalog.{name.catalog}", None):
            raise ValueError(f"{name.full}: tables of the catalog plugin {name.catalog!r} cannot be "
                             "replaced by switching their folder; use another catalog name")
        return f"{_quote(self._database(name))}.{_quote(name.table)}"

    def _database(self, name: TableName) -> str:
        return f"{self.database_prefix}{name.catalog}__{name.schema}"

    def _new_location(self, name: TableName, tag: str) -> str:
        return "/".join([self.root, "tables", name.catalog, name.schema, name.table,
                         f"{tag}-{uuid.uuid4().hex[:12]}"])

    # catalog operations
    def exists(self, name: TableName) -> bool:
        return self.spark.catalog.tableExists(self.identifier(name).replace("`", ""))

    def ensure_table(self, name: TableName, schema: T.StructType, comment: str | None = None,
                     required: Sequence[str] = (),
                     buckets: tuple[int, Sequence[str]] | None = None) -> bool:
        """Create the table if absent (keeping an existing one); True if created.

        ``buckets = (n, columns)`` stores the rows hash-bucketed on ``columns``
        into ``n`` files, so joins of two tables bucketed alike on those columns
        need no shuffle. The comment is set on existing tables too, best effort:
        a failure to set it only warns.
        """
        created = not self.exists(name)
        self._ensure_database(name)
        if created:
            # The folder is created by the first write; until then the table reads as empty.
            self._create(name, schema, self._new_location(name, "init"), required, buckets)
        if comment:
            self.set_comment(name, comment)
        return created

    def attach(self, name: TableName, schema: T.StructType, location: str,
               required: Sequence[str] = ()) -> None:
        """Register existing Parquet data at ``location`` as the table (read as is)."""
        self._ensure_database(name)
        self._create(name, schema, location, required)

    def _ensure_database(self, name: TableName) -> None:
        """Create the session-catalog database of ``name`` under the root, if needed."""
        database = self._database(name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} "
                       f"LOCATION {_sql_text(f'{self.root}/databases/{database}')}")

    def _create(self, name: TableName, schema: T.StructType, location: str,
                required: Sequence[str],
                buckets: tuple[int, Sequence[str]] | None = None) -> None:
        self._record(name, catalog=name.catalog, schema=name.schema, table=name.table, columns=_ddl(schema), location=location,
                     required=list(required), buckets=buckets and buckets[0], bucket_columns=list(buckets[1]) if buckets else [])
        self._define(name, schema, location, required, buckets)

    def _define(self, name: TableName, schema: T.StructType, location: str, required: Sequence[str],
                buckets: tuple[int, Sequence[str]] | None) -> None:
        columns = _ddl(schema)
        clustered = (f" CLUSTERED BY ({', '.join(_quote(c) for c in buckets[1])}) "
                     f"INTO {int(buckets[0])} BUCKETS") if buckets else ""
        props = (f" TBLPROPERTIES ({_sql_text(REQUIRED_PROPERTY)} = "
                 f"{_sql_text(','.join(required))})") if required else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.identifier(name)} ({columns}) "
                       f"USING parquet{clustered} LOCATION {_sql_text(location)}{props}")

    def set_comment(self, name: TableName, comment: str) -> bool:
        try:
            self.spark.sql(f"COMMENT ON TABLE {self.identifier(name)} IS {_sql_text(comment)}")
            return True
        except Exception as exc:
            # A missing privilege on an existing table must not fail the setup.
            log.warning("could not set the comment of %s: %s", name.full, exc)
            return False

    def read(self, name: TableName) -> DataFrame:
        return self.spark.table(self.identifier(name))

    def schema(self, name: TableName) -> T.StructType:
        return self.read(name).schema

    def required_columns(self, name: TableName) -> list[str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier(name)}").collect()
        props = {r["key"]: r["value"] for r in rows}
        value = props.get(REQUIRED_PROPERTY, "")
        return [c for c in value.split(",") if c]

    def bucket_spec(self, name: TableName) -> tuple[int, list[str]] | None:
        """(number of buckets, bucket columns) of a bucketed table, else None."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.identifier(name)}").collect()
        info = {r["col_name"]: r["data_type"] for r in rows}
        if "Num Buckets" not in info:
            return None
        columns = [c.strip().strip("`") for c in info["Bucket Columns"].strip("[]").split(",")]
        return int(info["Num Buckets"]), columns

    def replace(self, name: TableName, df: DataFrame, tag: str = "v") -> int:
        """Replace every row of the table with ``df``; return the rows written.

        ``df`` is conformed to the table's schema (names, order, types) and its
        required columns are checked for NULL inside the write. The table is
        switched to the new folder only after the write committed. A bucketed
        table is written through a temporary table definition with the same
        bucket layout, so the new files keep it.
        """
        target = self.schema(name)
        ready = enforce_not_null(conform_schema(df, target), self.required_columns(name),
                                 name.full)
        location = self._new_location(name, tag)
        written = Observation("written")
        observed = ready.observe(written, F.count(F.lit(1)).alias("rows"))
        buckets = self.bucket_spec(name)
        if buckets is None:
            observed.write.mode("errorifexists").parquet(location)
        else:
            stage = TableName(name.catalog, name.schema,
                              f"{name.table}__write_{location.rsplit('-', 1)[-1]}")
            # Rows of a bucket meet in one task, so that each bucket is one file.
            (observed.repartition(buckets[0], *buckets[1]).write.format("parquet").bucketBy(buckets[0], *buckets[1])
             .option("path", location).saveAsTable(self.identifier(stage)))
            # The definition only served the write; its files stay as the table's data.
            self.spark.sql(f"DROP TABLE {self.identifier(stage)}")
        self._record(name, location=location)
        self.spark.sql(f"ALTER TABLE {self.identifier(name)} SET LOCATION {_sql_text(location)}")
        self.spark.catalog.refreshTable(self.identifier(name).replace("`", ""))
        return int(written.get["rows"])

    def append(self, name: TableName, df: DataFrame,
               defaults: dict[str, Column] | None = None) -> None:
        """Append rows matched to the table's columns by name.

        Columns absent from ``df`` take their entry in ``defaults`` (for
        instance a creation time) or are written as NULL, which a required column refuses.
        """
        target = self.schema(name)
        df = apply_defaults(df, defaults or {})
        ready = df.select(*[
            (F.col(f.name).cast(f.dataType) if f.name in df.columns
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in target])
        ready = enforce_not_null(ready, self.required_columns(name), name.full)
        ready.write.insertInto(self.identifier(name))

    def add_column(self, name: TableName, column: str, data_type: str) -> bool:
        """Add a nullable column unless present; True if added."""
        if column in self.read(name).columns:
            return False
        self.spark.sql(f"ALTER TABLE {self.identifier(name)} ADD COLUMNS "
                       f"({_quote(column)} {data_type})")
        self._record(name, columns=_ddl(self.schema(name)))
        return True
