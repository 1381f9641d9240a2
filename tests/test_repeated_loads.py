"""Loads go on in one warehouse: in any order, run after run, and in another process."""

from __future__ import annotations

import os
import subprocess
import sys

from fxmart.plans import fx, indicators, pipelines, transfer
from fxmart.plans.warehouse import Warehouse
from fxmart.sources.tables import TableFolder
from tests.compare import bag, spark_rows
from tests.test_pipelines import folder_with_lookups, indicator_fetch

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_file_and_document_loads_work_in_any_order(spark, tiny):
    for jobs in ((transfer.csv_bulk_load, fx.fx_monthly_load, transfer.csv_transfer_load), (fx.fx_monthly_load, transfer.csv_transfer_load)):
        wh = Warehouse(spark)
        for job in jobs:
            job(spark, tiny, warehouse=wh)
        quarantines = ["fx_payload_quarantine", "transfer_quarantine"]
        before = {q: bag(spark_rows(wh.raw(q).drop("fields"))) for q in quarantines}
        rows = fx.fx_raw(wh).count()
        for job in jobs:
            job(spark, tiny, warehouse=wh)
        assert {q: bag(spark_rows(wh.raw(q).drop("fields"))) for q in quarantines} == before
        assert fx.fx_raw(wh).count() > rows


def test_payload_quarantine_is_the_same_after_a_rerun(spark, tiny):
    wh = Warehouse(spark)
    first = bag(spark_rows(transfer.payload_quarantine(spark, tiny, warehouse=wh)))
    assert bag(spark_rows(transfer.payload_quarantine(spark, tiny, warehouse=wh))) == first


def test_each_indicator_run_adds_its_own_pages_only(spark, tmp_path):
    root = folder_with_lookups(spark, tmp_path)
    wh = Warehouse(spark)
    for run in (1, 2, 3):
        fact = pipelines.indicator_pipeline(spark, root, indicator_fetch, "https://api.example.org", pause_seconds=0.0, warehouse=wh)
        assert fact.count() == 2 * run


def test_full_load_counts(spark, tiny):
    found = {r["relation"]: (r["rows_first"], r["rows_second"]) for r in pipelines.warehouse_full_load(spark, tiny).collect()}
    t = TableFolder(spark, tiny)
    start = t.read("indicator_raw").count()
    grown = {"world_bank_raw", "stg_worldbank", "fct_worldbank"}
    assert len(found) == 8
    for relation, (first, second) in found.items():
        assert (first - start == second - first > 0) if relation in grown else first == second > 0


OTHER_PROCESS = """
import sys
from pyspark.sql import SparkSession
from fxmart.plans import fx, indicators
from fxmart.plans.warehouse import Warehouse
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
wh = Warehouse(spark, root=sys.argv[1], name="kept")
print("COUNTS", fx.fx_raw(wh).count(), wh.table("staging", "stg_worldbank").count(), wh.mart("fct_usd_avg").count())
fx.fx_monthly_load(spark, sys.argv[2], warehouse=wh)
print("AGAIN", fx.fx_raw(wh).count(), indicators.indicator_yearly_load(spark, sys.argv[2], warehouse=wh).count())
"""


def test_another_process_opens_the_warehouse_by_name(spark, tiny, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path), name="kept")
    fx.append_load(spark, tiny, warehouse=wh)
    fx.fx_monthly_load(spark, tiny, warehouse=wh)
    loaded = indicators.indicator_yearly_load(spark, tiny, warehouse=wh).count()
    raw, averages = fx.fx_raw(wh).count(), wh.mart("fct_usd_avg").count()
    run = subprocess.run([sys.executable, "-c", OTHER_PROCESS, str(tmp_path), tiny], cwd=tmp_path, env=os.environ | {"PYTHONPATH": ROOT}, capture_output=True, text=True, timeout=300)
    lines = dict(line.split(" ", 1) for line in run.stdout.splitlines() if line.startswith(("COUNTS", "AGAIN")))
    landed = TableFolder(spark, tiny).read("indicator_raw").count()
    assert lines == {"COUNTS": f"{raw} {loaded} {averages}", "AGAIN": f"{raw} {2 * loaded - landed}"}, run.stderr[-3000:]
