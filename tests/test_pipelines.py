"""End-to-end pipelines with a fetch function backed by made-up documents."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fxmart.plans import pipelines
from tests.fixture_rows import FX_PAYLOADS, INDICATOR_BODY


def fx_fetch(url: str):
    # Made-up API: serves the test documents by month in the URL.
    months = {"2024-01-01": FX_PAYLOADS[0][2], "2024-02-01": FX_PAYLOADS[1][2]}
    for month, body in months.items():
        if f"/historical/{month}.json" in url:
            return 200, body
    return 404, '{"error": true}'


def indicator_fetch(url: str):
    # Made-up API: one request has data, one fails, the rest are empty.
    if "/countries/EGY/indicators/FP.CPI.TOTL.ZG" in url:
        return 200, INDICATOR_BODY
    if "/countries/SAU/" in url:
        raise ConnectionError("made-up network failure")
    return 200, '[{"page":1,"pages":1,"total":0},[]]'


def folder_with_lookups(spark, tmp_path):
    from tests.fixture_rows import LOOKUP, LOOKUP_DDL

    root = str(tmp_path)
    spark.createDataFrame(LOOKUP, LOOKUP_DDL).write.parquet(f"{root}/currency_lookup.parquet")
    spark.createDataFrame([("FP.CPI.TOTL.ZG", "Inflation", True), ("NY.GDP.MKTP.CD", "GDP", True)],
                          "indicator_code string, label string, active boolean").write.parquet(
        f"{root}/indicator_catalog.parquet")
    spark.createDataFrame([("Egypt", "Egypt")], "prefix string, canonical_name string").write.parquet(
        f"{root}/name_rules.parquet")
    spark.createDataFrame([], "country_name string, country_currency_code string, usd_exchange_rate string, "
                              "date_timestamp string, date string, source string").write.parquet(
        f"{root}/exchange_rate_raw.parquet")
    spark.createDataFrame([], "country_code string, country_name string, indicator_code string, "
                              "indicator_name string, year string, value double, date_retrieved string").write.parquet(
        f"{root}/indicator_raw.parquet")
    return root


def test_fx_pipeline_fetches_loads_and_fails_on_http_error(spark, tmp_path):
    root = folder_with_lookups(spark, tmp_path)
    runs = spark.createDataFrame([("2024-01-15",), ("2024-02-03",)], "run_date string")
    marts = pipelines.fx_pipeline(spark, root, runs, fx_fetch, "https://api.example.org")
    assert marts.where("country_code = 'KWT' AND year = 2024").first()["avg_usd_exchange_rate"] == Decimal("0.308")
    bad = spark.createDataFrame([("2023-05-01",)], "run_date string")
    with pytest.raises(Exception):
        pipelines.fx_pipeline(spark, root, bad, fx_fetch, "https://api.example.org").count()


def test_indicator_pipeline_skips_failed_requests(spark, tmp_path):
    root = folder_with_lookups(spark, tmp_path)
    fact = pipelines.indicator_pipeline(spark, root, indicator_fetch, "https://api.example.org", pause_seconds=0.0)
    rows = sorted((r["country_code"], r["year"], r["indicator_value"]) for r in fact.collect())
    assert rows == [("EGY", 2022, 0.0), ("EGY", 2023, 33.5)]
