"""Named Parquet tables in a folder, and the raw-table scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from fxmart.schemas import RAW_FX_SCHEMA


class TableFolder:
    """Tables stored as ``<root>/<name>.parquet``.

    ``lookup(name)`` reads a small fixed table as it is.  Joins against it
    are left to the planner, which broadcasts a side only when its size from
    file statistics is under ``spark.sql.autoBroadcastJoinThreshold`` (and
    AQE re-checks with runtime sizes); above that it plans a shuffled join.
    So no lookup is broadcast without a size check, and no extra job runs.

    Landed JSON may repeat a key, which is valid; the session is set to take
    the last value instead of rejecting the document.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._lookups: dict[str, DataFrame] = {}
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table stored as one file or as a folder of files."""
        return self.spark.read.parquet(self.path(name))

    def lookup(self, name: str) -> DataFrame:
        if name not in self._lookups:
            self._lookups[name] = self.read(name)
        return self._lookups[name]


def raw_table_scan(spark: SparkSession, path: str, schema: T.StructType = RAW_FX_SCHEMA) -> DataFrame:
    """Read a raw table under its declared schema (the exchange-rate table by default).

    Values are returned as stored.  A table that has not been written yet
    reads as zero rows with the declared columns.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*schema.names)
