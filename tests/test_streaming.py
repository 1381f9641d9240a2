"""Streaming loads survive a stop and restart, whatever order files land in."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fxmart.operators import flatten, merge
from fxmart.schemas import RAW_FX_COLUMNS, RAW_INDICATOR_COLUMNS
from fxmart.sources.tables import TableFolder
from fxmart.streaming import loads
from tests.compare import bag, spark_rows
from tests.conftest import data_root


def land(table_path: str, folder: str, name: str, chunks: int, reverse: bool) -> list[str]:
    """Split a table into ``chunks`` files in ``folder``; return them in landing order."""
    t = pq.read_table(table_path).sort_by([("fetched_at", "descending" if reverse else "ascending")])
    size = -(-t.num_rows // chunks)
    paths = []
    for i in range(chunks):
        part = t.slice(i * size, size)
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def test_fx_stream_restart_equals_latest_fetch_per_key(spark):
    src = os.path.join(data_root(), "odd")
    lookup = TableFolder(spark, src).lookup("currency_lookup")
    work = tempfile.mkdtemp(prefix="fxmart-stream-")
    staging_dir, landing = os.path.join(work, "staged"), os.path.join(work, "landing")
    os.makedirs(staging_dir)
    os.makedirs(landing)
    files = land(os.path.join(src, "fx_payloads.parquet"), staging_dir, "fx_payloads", 4, reverse=True)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.link(f, os.path.join(landing, os.path.basename(f)))
        q = loads.start_fx_stream_upsert(spark, landing, lookup, table, os.path.join(work, "w"), ckpt)
        q.awaitTermination()
    got = loads.fx_stream_table(spark, table)
    payloads = spark.read.parquet(os.path.join(src, "fx_payloads.parquet"))
    rows = flatten.fx_rates_explode(payloads, lookup, keep=("payload_id", "fetched_at"))
    want = merge.latest_per_key(
        rows,
        ["country_currency_code", "date"],
        ["country_name", "usd_exchange_rate", "date_timestamp", "source"],
        ["fetched_at", "payload_id"],
    ).select(*RAW_FX_COLUMNS)
    assert bag(spark_rows(got)) == bag(spark_rows(want))
    quarantined = spark.read.parquet(os.path.join(work, "w", "quarantine"))
    unusable = flatten.with_fx_parse(payloads).where(F.col("reason").isNotNull())
    assert bag(spark_rows(quarantined.select("payload_id", "reason"))) == bag(
        spark_rows(unusable.select("payload_id", "reason"))
    )


def test_indicator_stream_restart_appends_each_page_once(spark):
    src = os.path.join(data_root(), "odd")
    work = tempfile.mkdtemp(prefix="fxmart-stream-")
    staging_dir, landing = os.path.join(work, "staged"), os.path.join(work, "landing")
    os.makedirs(staging_dir)
    os.makedirs(landing)
    files = land(os.path.join(src, "indicator_payloads.parquet"), staging_dir, "indicator_payloads", 3, reverse=False)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    for batch in (files[:1], files[1:]):
        for f in batch:
            os.link(f, os.path.join(landing, os.path.basename(f)))
        q = loads.start_indicator_stream_append(spark, landing, table, ckpt)
        q.awaitTermination()
    q = loads.start_indicator_stream_append(spark, landing, table, ckpt)
    q.awaitTermination()
    cols = [c for c in RAW_INDICATOR_COLUMNS if c != "date_retrieved"]
    got = spark.read.parquet(table)
    payloads = spark.read.parquet(os.path.join(src, "indicator_payloads.parquet"))
    want = flatten.drop_null_observations(flatten.indicator_rows_flatten(payloads)).select(*cols)
    assert bag(spark_rows(got.select(*cols))) == bag(spark_rows(want))
    assert got.where(F.col("date_retrieved").isNull()).count() == 0
