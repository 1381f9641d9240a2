"""Shared pieces of the corpus operators: words, tables written between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.session import run_folder

#: A word is a run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet``, a file or a folder of files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared run folder and read them back.

    This cuts the lineage: a lost executor costs a read of files, not the
    steps before, and the planner knows the real size of the result.
    """
    path = run_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repeated(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs more than once."""
    return rows.join(rows.groupBy(key).count().where("count > 1").select(key), key)
