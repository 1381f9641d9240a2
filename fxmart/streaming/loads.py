"""Streaming loads of landed payloads.

FX upsert: payload files are read as a stream; each micro-batch explodes
its usable documents and merges them into a raw table partitioned by month.
A month's winning row per currency is the one from the latest fetch
(``fetched_at``, then ``payload_id``), whatever the arrival order, so
replaying a micro-batch after a restart, or a late fetch of an old month,
gives the same table.  The table holds one row per (currency, month), so its
size is bounded by the key space; it is partitioned by year and a
micro-batch rewrites only the year partitions it touches (dynamic partition
overwrite), never the whole table.

Indicator append: contributing pages are flattened and appended through
Spark's file sink, whose commit log makes each micro-batch land exactly once
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fxmart.operators import flatten, merge
from fxmart.schemas import RAW_FX_COLUMNS, RAW_INDICATOR_COLUMNS

FX_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("run_date", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
INDICATOR_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("country_request", T.StringType()),
        T.StructField("indicator_request", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("per_page", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
# The streamed FX table keeps the winning fetch of each key for later merges,
# partitioned by the year of the month (``part_year``).
FX_TABLE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_FX_COLUMNS]
    + [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("part_year", T.StringType()),
    ]
)
_FX_KEYS = ["country_currency_code", "date"]
_FX_VALUES = ["country_name", "usd_exchange_rate", "date_timestamp", "source", "fetched_at", "payload_id"]


def landed_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType, files_per_trigger: int | None) -> DataFrame:
    """Stream a landed table of ``folder``: all files and folders named ``<table>*.parquet``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{table}*.parquet")


def _read_fx_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(FX_TABLE_SCHEMA).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def merge_fx_micro_batch(
    spark: SparkSession, batch: DataFrame, epoch_id: int, lookup: DataFrame, table_path: str, work_path: str
) -> None:
    """Merge one micro-batch of FX payloads into the month-partitioned table.

    Only the month partitions present in the micro-batch are read and
    rewritten.  Every intermediate is written under ``work_path`` keyed by
    the epoch, so a replayed epoch overwrites its own files.
    """
    parsed = flatten.with_fx_parse(batch)
    parsed.where(F.col("reason").isNotNull()).select("payload_id", "reason").write.mode("overwrite").parquet(
        f"{work_path}/quarantine/epoch={epoch_id}"
    )
    rows = flatten.fx_rates_explode(batch, lookup, keep=("payload_id", "fetched_at"))
    incoming = merge.latest_per_key(rows, _FX_KEYS, _FX_VALUES, ["fetched_at", "payload_id"])
    staged_in = f"{work_path}/incoming/epoch={epoch_id}"
    incoming.write.mode("overwrite").parquet(staged_in)
    incoming = spark.read.parquet(staged_in)
    incoming = incoming.withColumn("part_year", F.substring("date", 1, 4))
    years = [r["part_year"] for r in incoming.select("part_year").distinct().collect()]
    if not years:
        return
    current = _read_fx_table(spark, table_path)
    both = incoming.select(*FX_TABLE_SCHEMA.names)
    if current is not None:
        both = current.where(F.col("part_year").isin(years)).unionByName(both)
    merged = merge.latest_per_key(both, _FX_KEYS, _FX_VALUES, ["fetched_at", "payload_id"])
    staged = f"{work_path}/merged/epoch={epoch_id}"
    merged.withColumn("part_year", F.substring("date", 1, 4)).select(*FX_TABLE_SCHEMA.names).write.mode(
        "overwrite"
    ).parquet(staged)
    (
        spark.read.parquet(staged)
        .repartition("part_year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part_year")
        .parquet(table_path)
    )


def start_fx_stream_upsert(
    spark: SparkSession,
    landing: str,
    lookup: DataFrame,
    table_path: str,
    work_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the FX upsert stream over the landed ``fx_payloads`` files."""
    src = landed_stream(spark, landing, "fx_payloads", FX_PAYLOAD_SCHEMA, files_per_trigger)
    writer = src.writeStream.foreachBatch(
        lambda df, epoch: merge_fx_micro_batch(spark, df, epoch, lookup, table_path, work_path)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def fx_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed FX table in raw-table column order."""
    current = _read_fx_table(spark, table_path)
    if current is None:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in RAW_FX_COLUMNS]))
    return current.select(*RAW_FX_COLUMNS)


def indicator_stream_rows(stream: DataFrame) -> DataFrame:
    """Raw indicator rows of a payload stream, stamped with the micro-batch time."""
    stamp = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    rows = flatten.drop_null_observations(flatten.indicator_rows_flatten(stream))
    return rows.select(*[c for c in RAW_INDICATOR_COLUMNS if c != "date_retrieved"], stamp.alias("date_retrieved"))


def start_indicator_stream_append(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the indicator append stream over the landed ``indicator_payloads`` files."""
    src = landed_stream(spark, landing, "indicator_payloads", INDICATOR_PAYLOAD_SCHEMA, files_per_trigger)
    writer = (
        indicator_stream_rows(src)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
