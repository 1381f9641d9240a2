"""The FX branch on hand-made payloads: explode, stage, average, check, upsert."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fxmart.operators import flatten, marts, merge, quality, staging
from fxmart.schemas import RAW_FX_COLUMNS
from tests.fixture_rows import FX_PAYLOAD_DDL, LOOKUP, LOOKUP_DDL, fx_payload_rows


@pytest.fixture()
def lookup(spark):
    return spark.createDataFrame(LOOKUP, LOOKUP_DDL)


def default_rules():
    names = [n for _, _, n in LOOKUP]
    return [
        *[quality.Rule(i + 1, "not_null", c) for i, c in enumerate(quality.NOT_NULL_COLUMNS)],
        quality.Rule(9, "accepted_values", "country_code", accepted=tuple(c for _, c, _ in LOOKUP)),
        quality.Rule(10, "accepted_values", "country_name", accepted=tuple(names)),
        quality.Rule(11, "accepted_values", "country_currency_code", accepted=tuple(c for c, _, _ in LOOKUP)),
        quality.Rule(12, "between", "exchange_rate", lo=0.0),
        quality.Rule(13, "between", "year", lo=1900.0, hi=2100.0),
        quality.Rule(14, "between", "month", lo=1.0, hi=12.0),
        quality.Rule(15, "between", "day", lo=1.0, hi=31.0),
        quality.Rule(16, "date_format", "date", fmt="%Y-%m-%d"),
    ]


def raw_rows(spark, lookup, ids=(1, 2, 3, 4)):
    payloads = spark.createDataFrame(fx_payload_rows(ids), FX_PAYLOAD_DDL)
    return flatten.fx_rates_explode(payloads, lookup).select(*RAW_FX_COLUMNS)


def test_explode_gives_twelve_rows_with_month_start_dates(spark, lookup):
    rows = raw_rows(spark, lookup).collect()
    assert len(rows) == 12
    assert {r["date"] for r in rows} == {"2024-01-01", "2024-02-01", "2025-01-01"}
    xxx = [r for r in rows if r["country_currency_code"] == "XXX"]
    assert xxx[0]["country_name"] is None and xxx[0]["usd_exchange_rate"] == "2"
    qar_null = [r for r in rows if r["country_currency_code"] == "QAR" and r["date"] == "2025-01-01"]
    assert qar_null[0]["usd_exchange_rate"] is None
    assert {r["source"] for r in rows} == {"open_exchange_rates"}


def test_yearly_average_rounds_twice_like_the_marts(spark, lookup):
    stg = staging.stg_exchange_rate(raw_rows(spark, lookup), lookup)
    got = {(r["country_code"], r["year"]): r["avg_usd_exchange_rate"] for r in marts.fct_usd_avg(stg).collect()}
    assert got == {
        ("EGY", 2024): Decimal("30.901"),
        ("SAU", 2024): Decimal("3.750"),
        ("ARE", 2024): Decimal("3.673"),
        ("QAT", 2024): Decimal("3.641"),
        ("KWT", 2024): Decimal("0.308"),
        (None, 2024): Decimal("2.000"),
        ("EGY", 2025): Decimal("50.800"),
        ("QAT", 2025): None,
    }
    assert marts.dim_countries(stg).count() == 6


def test_exact_mean_handles_negative_values_and_ties(spark):
    df = spark.createDataFrame(
        [("a", Decimal("-0.001")), ("a", Decimal("-0.002")), ("b", Decimal("0.001")), ("b", Decimal("0.002"))],
        "k string, v decimal(8,3)",
    )
    got = {r["k"]: r["m"] for r in marts.exact_mean_3dp(df, ["k"], "v", "m").collect()}
    assert got == {"a": Decimal("-0.002"), "b": Decimal("0.002")}


def test_check_suite_first_payload_passes_all_and_all_payloads_fail_four(spark, lookup):
    rules = default_rules()
    clean = quality.staging_check_run(staging.stg_exchange_rate(raw_rows(spark, lookup, ids=(1,)), lookup), rules)
    assert {r["status"] for r in clean.collect()} == {"pass"}
    dirty = quality.staging_check_run(staging.stg_exchange_rate(raw_rows(spark, lookup), lookup), rules).collect()
    failing = {(r["check_name"], r["column_name"]): r["failures"] for r in dirty if r["status"] == "fail"}
    assert failing == {
        ("not_null", "country_code"): 1,
        ("not_null", "country_name"): 1,
        ("not_null", "exchange_rate"): 1,
        ("accepted_values", "country_currency_code"): 1,
    }
    assert len(dirty) == 16


def test_empty_table_passes_every_rule_with_zero(spark, lookup):
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_FX_COLUMNS))
    out = quality.staging_check_run(staging.stg_exchange_rate(empty, lookup), default_rules()).collect()
    assert len(out) == 16 and {(r["failures"], r["status"]) for r in out} == {(0, "pass")}


def test_unknown_check_or_format_fails_before_any_job(spark, lookup):
    stg = staging.stg_exchange_rate(raw_rows(spark, lookup), lookup)
    with pytest.raises(ValueError):
        quality.staging_check_run(stg, [quality.Rule(1, "date_format", "date", fmt="%d.%m.%Y")])
    with pytest.raises(ValueError):
        quality.staging_check_run(stg, [quality.Rule(1, "unique", "date")])


UPSERT_DDL = "batch_id bigint, loaded_at timestamp, " + ", ".join(f"{c} string" for c in RAW_FX_COLUMNS)


def table(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_FX_COLUMNS))


def test_upsert_keeps_name_updates_to_null_inserts_and_never_matches_null_keys(spark):
    import datetime as dt

    d = "2024-01-01"
    target = table(
        spark,
        [
            ("Old", "EGP", "30.0", "1", d, "s"),
            ("Saudi Arabia", "SAR", "3.75", "1", d, "s"),
            ("Qatar", "QAR", "3.641", "1", d, "s"),
            (None, None, "9", "1", d, "s"),
        ],
    )
    t0 = dt.datetime(2024, 1, 2)
    batch = spark.createDataFrame(
        [
            (1, t0, "Egypt", "EGP", "30.9", "2", d, "s2"),
            (1, t0, "Qatar", "QAR", None, "2", d, "s2"),
            (1, t0, "Kuwait", "KWD", "0.3065", "2", d, "s2"),
            (1, t0, None, None, "9", "2", d, "s2"),
        ],
        UPSERT_DDL,
    )
    merged, rejected = merge.keyed_upsert(target, batch)
    rows = sorted((tuple(r) for r in merged.collect()), key=lambda r: (r[1] or "", r[0] or ""))
    assert rejected.count() == 0
    assert rows == sorted(
        [
            ("Old", "EGP", "30.9", "2", d, "s2"),
            ("Saudi Arabia", "SAR", "3.75", "1", d, "s"),
            ("Qatar", "QAR", None, "2", d, "s2"),
            ("Kuwait", "KWD", "0.3065", "2", d, "s2"),
            (None, None, "9", "1", d, "s"),
            (None, None, "9", "2", d, "s2"),
        ],
        key=lambda r: (r[1] or "", r[0] or ""),
    )


def test_upsert_applies_batches_in_order_and_rejects_repeated_keys(spark):
    import datetime as dt

    d = "2024-01-01"
    target = table(spark, [("A", "AAA", "1", "1", d, "s"), ("A", "AAA", "1", "1", d, "s")])
    late, early = dt.datetime(2024, 3, 1), dt.datetime(2024, 2, 1)
    batches = spark.createDataFrame(
        [
            (2, late, "A2", "AAA", "3", "3", d, "s"),
            (1, early, "A1", "AAA", "2", "2", d, "s"),
            (1, early, "B1", "BBB", "5", "2", d, "s"),
            (3, late, "B3", "BBB", "6", "3", d, "s"),
            (4, late, "C", "CCC", "7", "3", d, "s"),
            (4, late, "C", "CCC", "8", "3", d, "s"),
        ],
        UPSERT_DDL,
    )
    merged, rejected = merge.keyed_upsert(target, batches)
    assert [r["batch_id"] for r in rejected.collect()] == [4]
    got = sorted(tuple(r) for r in merged.collect())
    assert got == sorted(
        [
            ("A", "AAA", "3", "3", d, "s"),
            ("A", "AAA", "3", "3", d, "s"),
            ("B1", "BBB", "6", "3", d, "s"),
        ]
    )
    again, _ = merge.keyed_upsert(merged, batches)
    assert sorted(tuple(r) for r in again.collect()) == got
