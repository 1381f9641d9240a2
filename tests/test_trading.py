"""Back-tests, as-of values, drivers, rate versions and checked marts on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxmart.operators import history, marts, quality, staging, trading
from fxmart.operators.reports import currency_cross_rates
from fxmart.operators.series import indicator_dedup_latest
from fxmart.plans import fx
from fxmart.plans import quality as quality_jobs
from fxmart.plans.warehouse import Warehouse
from fxmart.schemas import RAW_INDICATOR_SCHEMA
from fxmart.sources.tables import TableFolder
from tests.compare import bag, spark_rows
from tests.fixture_rows import FX_PAYLOAD_DDL

STAGED = "country_code string, year int, month int, exchange_rate decimal(8,3)"


def monthly(spark, rows):
    return trading.monthly_rates(spark.createDataFrame([(c, y, m, None if r is None else Decimal(r)) for c, y, m, r in rows], STAGED))


def test_strategy_follows_the_trend_of_two_calendar_months(spark):
    rows = [
        ("AAA", 2019, 11, "4"), ("AAA", 2019, 12, "2"), ("AAA", 2020, 1, "1"), ("AAA", 2020, 2, "2"),
        # Means of 2 from several rates: exactly as before, so there is no position in March.
        ("AAA", 2020, 3, "1"), ("AAA", 2020, 3, "3"), ("AAA", 2020, 4, "1"),
        # May is missing, and so June and July do not count; a mean of zero counts as missing.
        ("AAA", 2020, 6, "5"), ("AAA", 2020, 7, "5"), ("AAA", 2020, 8, "0"), (None, 2020, 1, "1"), ("AAA", None, None, "1"),
        ("BBB", 2020, 1, "1"), ("BBB", 2020, 2, "1"), ("BBB", 2020, 3, None),
    ]
    found = {(r["country_code"], r["year"]): tuple(r)[2:] for r in trading.strategy_returns(monthly(spark, rows)).collect()}
    ln2 = round(math.log(2), 9)
    # January: long, gains ln 2. February: long, loses it. March: short, nothing happens. April: no position.
    assert found == {("AAA", 2020): (4, ln2, 0.0)}


def test_currencies_that_move_together_and_apart(spark):
    rates = {"AAA": "1 2 1 2 4", "BBB": "4 2 4 2 1", "CCC": "3 3 3 3 3", "DDD": "1 2 1"}
    rows = [(c, 2020 + (m > 1), 11 + m if m < 2 else m - 1, r) for c, all_rates in rates.items() for m, r in enumerate(all_rates.split())]
    found = {(r["country_a"], r["country_b"]): (r["n_months"], r["correlation"]) for r in trading.comovement(monthly(spark, rows)).collect()}
    # Four gains each, two of the last country; a currency that never moves has no correlation.
    assert {pair: n for pair, (n, _) in found.items()} == {(a, b): 2 if b == "DDD" else 4 for a in rates for b in rates if a < b}
    assert found.pop(("AAA", "BBB"))[1] == pytest.approx(-1)
    assert {r for _, r in found.values()} == {None}


def test_indicator_strategy_buys_above_the_median_and_sells_below(spark):
    returns = spark.createDataFrame([(c, 2020, r) for c, r in zip("ABCDEF", (0.1, 0.3, 0.5, 0.7, 0.9, 5.0), strict=True)], "country_code string, year int, hold_return double")
    grown = [("A", "X", 2018, 4.0), ("B", "X", 2018, 3.0), ("C", "X", 2018, 2.0), ("D", "X", 2018, 2.0000000001), ("E", "X", 2018, -1.0), ("F", "X", 2018, None),
             ("A", "X", 2019, 9.0), ("A", "Y", 2018, 1.0), ("B", "Y", 2018, 1.0), ("A", "Z", 2147483647, 1.0)]
    growth = spark.createDataFrame(grown, "country_code string, indicator_code string, year int, growth_pct double")
    # The median is 2; C and D stand at it. Bought: A and B, 0.2 on average; sold: E.
    assert [tuple(r) for r in trading.returns_on_signals(returns, growth).collect()] == [("X", 2020, 2, 1, -0.7)]


def test_suspect_rates_stand_far_from_the_median_of_all_rows(spark):
    rows = [("AAA", 2020, "2020-01-01", "1")] * 3 + [("AAA", 2020, "2020-02-01", r) for r in ("2", "2.002", "2.002", "0.5", "0.499")]
    rows += [("AAA", 2021, "2021-01-01", "9"), ("BBB", 2020, "2020-01-01", "-1"), ("BBB", 2020, "2020-01-01", "7"), ("BBB", 2020, "2020-01-01", "-1"), (None, 2020, "2020-01-01", "1")]
    rows += [("CCC", 2020, "2020-01-01", r) for r in ("1", "1.001", "0.1", "50")]
    table = spark.createDataFrame([(c, y, d, Decimal(r)) for c, y, d, r in rows], "country_currency_code string, year int, date string, exchange_rate decimal(8,3)")
    found = {tuple(map(str, r)) for r in quality.suspect_rates(table).collect()}
    assert found == {
        ("AAA", "2020-02-01", "2.002", "1.0000", "2"), ("AAA", "2020-02-01", "0.499", "1.0000", "1"),
        ("CCC", "2020-01-01", "0.100", "1.0005", "1"), ("CCC", "2020-01-01", "50.000", "1.0005", "1"),
    }


def test_restatement_brings_the_mart_up_to_date(spark, odd):
    wh = Warehouse(spark)
    before = bag(spark_rows(fx.fct_usd_avg(spark, odd)))
    changed = fx.fx_batch_restatement(spark, odd, warehouse=wh).collect()
    after = bag(spark_rows(wh.mart("fct_usd_avg")))
    lookup = TableFolder(spark, odd).lookup("currency_lookup")
    assert after == bag(spark_rows(marts.fct_usd_avg(staging.stg_exchange_rate(fx.fx_raw(wh), lookup))))
    assert after - before == bag([(r["country_code"], r["new_avg"], r["year"]) for r in changed])
    assert before - after == bag([(r["country_code"], r["old_avg"], r["year"]) for r in changed if not r["is_new"]])


def test_indicators_count_from_the_month_after_their_retrieval(spark):
    rates = monthly(spark, [("AAA", 2020, m, str(m)) for m in range(1, 7)])
    seen = lambda year, value, at, country="AAA": (country, "A", "IND", "I", year, value, at)
    raw = spark.createDataFrame([
        seen("2018", 1.0, "2020-01-31T23:59:59"), seen("2019", 2.0, "2020-03-01T00:00:00"), seen("2018", 3.0, "2020-04-02T00:00:00"),
        seen("2019", 5.0, "2020-05-05T10:00:00"), seen("2019", 4.0, "2020-05-05T10:00:00"), seen("2019", 9.0, "unreadable"), seen("2019", 9.0, "2019-01-01T00:00:00", "BBB"),
    ], RAW_INDICATOR_SCHEMA)
    found = {r["date"]: (r["monthly_rate"], r["indicator_year"], r["indicator_value"]) for r in trading.indicators_as_of(rates, raw).collect()}
    assert found == {
        "2020-02-01": (2.0, 2018, 1.0), "2020-03-01": (3.0, 2018, 1.0), "2020-04-01": (4.0, 2019, 2.0),
        "2020-05-01": (5.0, 2019, 2.0), "2020-06-01": (6.0, 2019, 5.0),
    }


def test_drivers_equal_least_squares_on_scaled_series(spark):
    draw = np.random.default_rng(1)
    x = draw.standard_normal((60, 3)) * [1, 50, 0.01]
    y = x @ [2, 0.1, -30] + draw.standard_normal(60)
    changes = spark.createDataFrame([(f"C{i % 6}", 2000 + i // 6, float(v)) for i, v in enumerate(y)] + [("C0", 1990, 7.0)], "country_code string, year int, change_pct double")
    grown = [(f"C{i % 6}", 2000 + i // 6, f"I{k}", float(x[i, k])) for i in range(60) for k in range(3)]
    growth = spark.createDataFrame([*grown, ("C0", 1990, "I0", 1.0)], "country_code string, year int, indicator_code string, growth_pct double")
    catalog = lambda *codes: spark.createDataFrame([(c, True) for c in codes] + [("off", False)], "indicator_code string, active boolean")
    scaled = lambda a: (a - a.mean(axis=0)) / a.std(axis=0, ddof=1)
    expected = np.linalg.lstsq(scaled(x), scaled(y), rcond=None)[0]
    found = {r["indicator_code"]: (r["n_obs"], r["coefficient"]) for r in trading.change_drivers(changes, growth, catalog("I0", "I1", "I2")).collect()}
    assert {k: n for k, (n, _) in found.items()} == dict.fromkeys(("I0", "I1", "I2"), 60)
    assert [found[f"I{k}"][1] for k in range(3)] == pytest.approx(expected)
    twice = growth.union(growth.where("indicator_code = 'I0'").withColumn("indicator_code", F.lit("I3")))
    assert all(r["coefficient"] is None for r in trading.change_drivers(changes, twice, catalog("I0", "I3")).collect())
    few = trading.change_drivers(changes.limit(3), growth, catalog("I0", "I1", "I2")).collect()
    assert [(r["n_obs"], r["coefficient"]) for r in few] == [(3, None)] * 3


def payload(pid, hour, rates, run="2024-01-15"):
    return pid, run, dt.datetime(2024, 2, 1, hour), 200, json.dumps({"timestamp": 1, "rates": rates})


def test_rate_history_in_any_order_and_twice(spark):
    rows = [
        payload(1, 1, {"AAA": 3.5, "BBB": None}), payload(2, 2, {"AAA": "3.50", "BBB": "n/a"}), payload(3, 3, {"AAA": 4}),
        payload(5, 4, {"AAA": 3.5}), payload(4, 4, {"AAA": 9}), payload(6, 5, {"AAA": 3.5, "BBB": 1}),
    ]
    at = lambda hour: dt.datetime(2024, 2, 1, hour)
    month = "2024-01-01"
    expected = bag([
        ("AAA", month, 3.5, 1, at(1), at(3)), ("AAA", month, 4.0, 3, at(3), at(4)), ("AAA", month, 3.5, 5, at(4), None),
        ("BBB", month, None, 1, at(1), at(5)), ("BBB", month, 1.0, 6, at(5), None),
    ])
    table = spark.createDataFrame(rows, FX_PAYLOAD_DDL)
    assert bag(spark_rows(history.rate_versions(history.one_per_fetch(history.fetched_rates(table))))) == expected
    wh = Warehouse(spark)
    for part in ("payload_id in (2, 6)", "payload_id in (3, 5)", "payload_id in (1, 4)", "true"):
        found = fx.load_rate_history(wh, table.where(part))
    assert bag(spark_rows(found)) == expected
    assert bag(spark_rows(fx.load_rate_history(wh, table.limit(0)))) == expected


def test_checked_publish_adds_up_to_the_raw_table(spark, odd):
    wh = Warehouse(spark)
    used = quality_jobs.fx_checked_publish(spark, odd, warehouse=wh).agg(F.sum("rows_used")).first()[0]
    aside = wh.table("staging", "exchange_rate_set_aside")
    assert used + aside.count() == TableFolder(spark, odd).read("exchange_rate_raw").count()
    assert aside.where("size(failed_rules) = 0").count() == 0 < used


def test_failed_rules_are_listed(spark):
    rules = [quality.Rule(2, "between", "rate", lo=0.0), quality.Rule(1, "not_null", "name"), quality.Rule(3, "accepted_values", "name", accepted=("a",))]
    rows = spark.createDataFrame([(None, 1.0), ("a", -1.0), ("b", -1.0), ("a", None)], "name string, rate double")
    assert [r[0] for r in rows.select(quality.failed_rules(rules, rows.columns)).collect()] == [[1], [2], [2, 3], []]


def test_latest_retrieval_is_found_on_the_local_clock(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # The clocks skip 02:30 in that night, yet it is the earlier text.
        rows = [("AAA", "A", "IND", "I", "2020", v, at) for v, at in [(1.0, "2024-03-10T02:30:00"), (2.0, "2024-03-10T03:10:00")]]
        assert indicator_dedup_latest(spark.createDataFrame(rows, RAW_INDICATOR_SCHEMA)).first()["value"] == 2.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_cross_rates_need_finite_numbers_and_rates_keep_their_digits(spark):
    body = '{"timestamp":1,"rates":{"AAA":0.1234567890123456789,"BBB":2,"CCC":"NaN","DDD":"Infinity","EEE":0}}'
    table = spark.createDataFrame([(1, "2024-01-15", dt.datetime(2024, 2, 1), 200, body)], FX_PAYLOAD_DDL)
    assert {(r["base"], r["quote"]) for r in currency_cross_rates(table).collect()} == {("AAA", "BBB"), ("BBB", "AAA")}
    from fxmart.operators.flatten import fx_rates_explode

    lookup = spark.createDataFrame([], "country_currency_code string, country_code string, country_name string")
    assert fx_rates_explode(table, lookup).where("country_currency_code = 'AAA'").first()["usd_exchange_rate"] == "0.1234567890123456789"
