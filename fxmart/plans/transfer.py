"""Bulk loads of staged transfer CSV files, and payload quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.operators import reports
from fxmart.plans.fx import create_fx_raw
from fxmart.plans.warehouse import Warehouse
from fxmart.schemas import RAW_FX_SCHEMA, RAW_INDICATOR_SCHEMA
from fxmart.sources import transfer_csv
from fxmart.sources.tables import TableFolder

# Raw table fed by each transfer target.
TARGET_SCHEMAS = {"exchange_rate": RAW_FX_SCHEMA, "world_bank_raw": RAW_INDICATOR_SCHEMA}


def parsed_records(landed: DataFrame) -> DataFrame:
    """Every data record of every landed file, with the reason it cannot load (or NULL)."""
    recs = transfer_csv.csv_records(landed.select("file_name", "target_table", "content"))
    return recs.withColumn("problem", transfer_csv.record_problem(F.col("target_table"), F.col("fields")))


def csv_transfer_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load every landed file into its raw table by position, quarantining bad records.

    Returns the loaded records: file, record number, target and field texts.
    """
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    recs = wh.materialize(parsed_records(t.read("landed_csv")), "transfer_records")
    wh.append_new(
        "raw", "transfer_quarantine",
        recs.where(F.col("problem").isNotNull()).select("file_name", "record_no", "target_table", "fields", "problem"),
        ["file_name", "record_no"],
    )
    good = recs.where(F.col("problem").isNull())
    create_fx_raw(wh)
    wh.create_raw("world_bank_raw", RAW_INDICATOR_SCHEMA)
    for target, schema in TARGET_SCHEMAS.items():
        wh.append(target, transfer_csv.records_as_table(good.where(F.col("target_table") == target), schema))
    return good.select("file_name", "record_no", "target_table", "fields")


def csv_bulk_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Copy FX transfer files file by file: one bad record rejects its whole file.

    Returns one row per file with its record counts and whether it loaded.
    """
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    landed = t.read("landed_csv").where(F.col("target_table") == "exchange_rate")
    recs = wh.materialize(
        transfer_csv.csv_records(landed.select("file_name", "content")).withColumn(
            "_bad", F.size("fields") != 6
        ),
        "bulk_records",
    )
    files = landed.select("file_name").join(
        recs.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("records"), F.count_if("_bad").alias("bad_records")
        ),
        "file_name",
        "left",
    ).select(
        "file_name",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records"),
    ).withColumn("accepted", F.col("bad_records") == 0)
    files = wh.materialize(files, "bulk_files")
    accepted = recs.join(files.where("accepted").select("file_name"), "file_name", "left_semi")
    create_fx_raw(wh)
    wh.append("exchange_rate", transfer_csv.records_as_table(accepted, RAW_FX_SCHEMA))
    return files


def payload_quarantine(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Split landed payloads of both APIs into usable ones and a quarantine with reasons."""
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    fx, ind = t.read("fx_payloads"), t.read("indicator_payloads")
    flagged = wh.materialize(reports.payload_quarantine_all(fx, ind), "payload_reasons")
    keys = ["source_table", "payload_id"]
    wh.append_new("raw", "usable_payloads", flagged.where(F.col("reason").isNull()).select(*keys), keys)
    return wh.append_new("raw", "payload_quarantine", flagged.where(F.col("reason").isNotNull()).select(*keys, "reason"), keys)
