"""Loads and approximate queries against plain-Python computations on the same rows."""

from __future__ import annotations

import csv
import io
import math
import os
from collections import Counter

import duckdb
import pytest

from fxmart.plans import fx, indicators, transfer
from tests.compare import bag, spark_rows
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def records(content):
    rows = list(csv.reader(io.StringIO(content, newline="")))
    return [[f if f != "" else None for f in r] for r in rows[1:]]


def is_number(text):
    if text is None:
        return True
    try:
        float(text.strip())
    except ValueError:
        return False
    return text.strip().lower() not in ("nan", "inf", "-inf", "infinity", "-infinity", "+inf")


def landed(folder):
    return duckdb.sql(f"SELECT file_name, target_table, content FROM '{folder}/landed_csv.parquet'").fetchall()


@pytest.mark.parametrize("name", FOLDERS)
def test_csv_transfer_load_keeps_well_formed_records(spark, name):
    folder = os.path.join(data_root(), name)
    expected = Counter()
    for file_name, target, content in landed(folder):
        width = {"exchange_rate": 6, "world_bank_raw": 7}.get(target)
        for i, rec in enumerate(records(content), start=1):
            if len(rec) != width:
                continue
            if target == "world_bank_raw" and not is_number(rec[5]):
                continue
            expected[(file_name, i, target, tuple(rec))] += 1
    got = Counter(
        (r["file_name"], r["record_no"], r["target_table"], tuple(r["fields"]))
        for r in transfer.csv_transfer_load(spark, folder).collect()
    )
    assert got == expected


@pytest.mark.parametrize("name", FOLDERS)
def test_csv_bulk_load_rejects_whole_files(spark, name):
    folder = os.path.join(data_root(), name)
    expected = set()
    for file_name, target, content in landed(folder):
        if target != "exchange_rate":
            continue
        recs = records(content)
        bad = sum(1 for r in recs if len(r) != 6)
        expected.add((file_name, len(recs), bad, bad == 0))
    got = {tuple(r) for r in transfer.csv_bulk_load(spark, folder).collect()}
    assert got == expected


def test_indicator_csv_extract_round_trip(spark):
    folder = os.path.join(data_root(), "odd")
    stamp = "2026-01-01T00:00:00.000000"
    got = indicators.indicator_csv_extract(spark, folder, date_retrieved=stamp)
    flat = indicators.drop_null_observations(spark, folder)
    want = [
        tuple(None if v == "" else v for v in (r["country_code"], r["country_name"], r["indicator_code"], r["indicator_name"], r["year"]))
        + (r["value"], stamp)
        for r in flat.collect()
    ]
    assert bag(spark_rows(got)) == bag(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_request_urls_match_plain_python(spark, name):
    folder = os.path.join(data_root(), name)
    base = "https://api.example.org"
    codes = sorted(r[0] for r in duckdb.sql(f"SELECT country_currency_code FROM '{folder}/currency_lookup.parquet'").fetchall())
    countries = {r[0] for r in duckdb.sql(f"SELECT country_code FROM '{folder}/currency_lookup.parquet'").fetchall()}
    active = {r[0] for r in duckdb.sql(f"SELECT indicator_code FROM '{folder}/indicator_catalog.parquet' WHERE active").fetchall()}
    months = set()
    for (run_date,) in duckdb.sql(f"SELECT run_date FROM '{folder}/fx_payloads.parquet'").fetchall():
        months.add(run_date[:7] + "-01")
    expected = {("fx", m, f"{base}/historical/{m}.json?symbols={','.join(codes)}") for m in months}
    expected |= {
        ("indicator", f"{c}/{i}", f"{base}/countries/{c}/indicators/{i}?format=json&per_page=100")
        for c in countries
        for i in active
    }
    got = {tuple(r) for r in indicators.request_urls(spark, folder, fx_base=base, indicator_base=base).collect()}
    assert got == expected
