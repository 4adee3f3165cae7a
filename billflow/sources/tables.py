"""Reading the billing tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from billflow.sources.declared import ALL_SCHEMAS


class MissingSourceColumns(ValueError):
    """A source lacks a column its declared schema requires."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema.

    Only declared columns are read, with declared types; column pruning and
    filters still reach the Parquet scan. With ``strict`` the stored schema is
    checked first (a footer read, no data scan) and a missing declared column
    raises instead of reading as NULL.
    """
    schema = ALL_SCHEMAS[name]
    path = table_path(root, name)
    if strict:
        stored = set(spark.read.parquet(path).columns)
        missing = [f.name for f in schema.fields if f.name not in stored]
        if missing:
            raise MissingSourceColumns(f"{name} lacks declared columns {missing}")
    return spark.read.schema(schema).parquet(path)


class SourceTables:
    """Named DataFrames that the plans read from.

    Built from a folder of Parquet files (one per table), from a source reader
    such as ``billflow.sources.jdbc.JdbcSource`` (one parallel range read per
    table), or from DataFrames handed in directly, so that the same plans run
    on a remote database, on staged extracts and on small hand-built inputs.
    Tables are read lazily, on first use.
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None,
                 root: str | None = None, reader=None, splits: Mapping | None = None):
        self.spark = spark
        self._frames = dict(frames or {})
        self.root = root
        self._reader = reader
        self._splits = dict(splits or {})

    @classmethod
    def from_reader(cls, spark: SparkSession, reader, splits: Mapping | None = None
                    ) -> "SourceTables":
        """Tables read through ``reader.read(name, split)``, with an optional range split each."""
        return cls(spark, reader=reader, splits=splits)

    @classmethod
    def parquet(cls, spark: SparkSession, root: str) -> "SourceTables":
        return cls(spark, root=root)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "SourceTables":
        return cls(spark, frames=frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._reader is not None:
                self._frames[name] = self._reader.read(name, self._splits.get(name))
            elif self.root is not None:
                self._frames[name] = read_table(self.spark, self.root, name)
            else:
                raise KeyError(f"table {name!r} was not provided")
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def strict(self, name: str) -> DataFrame:
        """The table, failing if its stored schema lacks a declared column."""
        if name in self._frames or self.root is None:
            return self[name]
        return read_table(self.spark, self.root, name, strict=True)

    def replace(self, **frames: DataFrame) -> "SourceTables":
        """A copy with some tables swapped for other DataFrames."""
        return SourceTables(self.spark, {**self._frames, **frames}, self.root, self._reader,
                            self._splits)
