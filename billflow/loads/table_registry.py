"""The tables of a deployment, kept as files inside it.

Spark's default catalog lives in memory and ends with the process. A deployment therefore
records every definition of a table, and every folder that a table is switched to, in its
own folder. A later process finds the tables there without any catalog service.

Each record is one small file that appears at once or not at all, and the latest version of
a table counts. A new record is the moment at which replaced rows become current.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

RECORD = ("version bigint, catalog string, schema string, table string, columns string, location string, "
          "required array<string>, buckets int, bucket_columns array<string>")


class TableRegistry:
    """Versioned table definitions under ``root``. A table has one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/registry"

    def tables(self) -> list[Row]:
        """The latest record of every table; none in a new deployment."""
        try:
            records = self.spark.read.schema(RECORD).json(self.path)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        latest = F.max_by(F.struct(*records.columns), "version").alias("r")
        return records.groupBy("catalog", "schema", "table").agg(latest).select("r.*").collect()

    def record(self, **definition) -> None:
        """Add a version of one table; ``definition`` names the fields of ``RECORD``."""
        self.spark.createDataFrame([Row(**definition)], RECORD).coalesce(1).write.mode("append").json(self.path)
