"""The page-completion loop fetches missing pages until none is missing."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from fxmart.operators import reports
from fxmart.plans import indicators
from fxmart.plans.warehouse import Warehouse
from tests.fixture_rows import INDICATOR_PAYLOAD_DDL


def page_body(page: int, pages: int, years: list[int]) -> str:
    # Made-up indicator page for one request.
    obs = [
        {"countryiso3code": "AAA", "country": {"value": "Aland"}, "indicator": {"id": "X.Y", "value": "Thing"},
         "date": str(y), "value": float(y) / 10}
        for y in years
    ]
    return json.dumps([{"page": page, "pages": pages, "per_page": 2, "total": 2 * pages}, obs])


def landed_pages(spark, pages: dict[int, str]):
    t0 = dt.datetime(2025, 1, 1)
    rows = [(i, "AAA", "X.Y", p, 2, 200, t0 + dt.timedelta(minutes=i), body) for i, (p, body) in enumerate(pages.items(), 1)]
    return spark.createDataFrame(rows, INDICATOR_PAYLOAD_DDL)


def test_missing_pages_are_fetched_until_complete(spark):
    years = {1: [2025, 2024], 2: [2023, 2022], 3: [2021, 2020]}
    landed = landed_pages(spark, {1: page_body(1, 3, years[1]), 3: page_body(3, 3, years[3])})
    assert [r["page"] for r in reports.indicator_missing_pages(landed).collect()] == [2]
    asked = []

    def fetch(missing):
        wanted = [r["page"] for r in missing.collect()]
        asked.append(wanted)
        rows = [("AAA", "X.Y", p, 2, 200, dt.datetime(2025, 2, 1), page_body(p, 3, years[p])) for p in wanted]
        return spark.createDataFrame(
            rows,
            "country_request string, indicator_request string, page int, per_page int, http_status int, "
            "fetched_at timestamp, body string",
        )

    wh = Warehouse(spark)
    done = indicators.complete_indicator_pages(spark, landed, fetch, wh)
    assert asked == [[2]]
    assert reports.indicator_missing_pages(done).count() == 0
    report = indicators.page_completion_report(done).collect()
    assert [(r["pages"], r["pages_landed"], r["pages_missing"]) for r in report] == [(3, 3, 0)]
    years_loaded = sorted(int(r["year"]) for r in indicators.flatten.indicator_raw_rows(done, "t").collect())
    assert years_loaded == [2020, 2021, 2022, 2023, 2024, 2025]
    assert done.select(F.countDistinct("payload_id")).first()[0] == done.count()


def test_loop_stops_when_a_round_does_not_help(spark):
    landed = landed_pages(spark, {1: page_body(1, 2, [2025, 2024])})
    calls = []

    def fetch(missing):
        calls.append(missing.count())
        return spark.createDataFrame(
            [], "country_request string, indicator_request string, page int, per_page int, http_status int, "
                "fetched_at timestamp, body string"
        )

    done = indicators.complete_indicator_pages(spark, landed, fetch, Warehouse(spark))
    assert len(calls) == 1
    assert reports.indicator_missing_pages(done).count() == 1


def test_series_that_grows_while_it_is_fetched(spark):
    landed = landed_pages(spark, {1: page_body(1, 2, [2025, 2024])})
    answers = spark.createDataFrame(
        [("AAA", "X.Y", 2, p, 200, page_body(p, min(p + 1, 6), [2025 - 2 * p, 2024 - 2 * p])) for p in range(2, 7)],
        "country_request string, indicator_request string, per_page int, page int, http_status int, body string",
    )
    done = indicators.complete_indicator_pages(spark, landed, indicators.table_page_fetch(answers), Warehouse(spark))
    assert sorted(r["page"] for r in done.collect()) == [1, 2, 3, 4, 5, 6]


def test_each_page_is_parsed_once(spark, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(body):
        parsed.add(1)
        return body

    parse_body = reports.parse_body
    monkeypatch.setattr(reports, "parse_body", lambda body: parse_body(counted(body)))
    landed = landed_pages(spark, {1: page_body(1, 2, [2025, 2024])})
    # Made-up answers: each page tells of one more.
    answers = spark.createDataFrame(
        [("AAA", "X.Y", 2, p, 200, page_body(p, min(p + 1, 5), [2025 - 2 * p])) for p in range(2, 6)],
        "country_request string, indicator_request string, per_page int, page int, http_status int, body string",
    )
    wh = Warehouse(spark)
    done = indicators.complete_indicator_pages(spark, landed, indicators.table_page_fetch(answers), wh)
    assert done.count() == wh.raw("indicator_page_headers").count() == parsed.value == 5


def test_envelopes_that_carry_observations(spark):
    bodies = {"[{}, [null]]": 1, "[{}, [0, 1]]": 2, "[{}, []]": 0, "[{}, null]": 0, '[{}, {"0": 1}]': 0, "[{}, 5]": 0, "[{}]": 0, "{}": 0, "x": 0}
    rows = spark.createDataFrame(list(bodies.items()), "body string, expected int")
    found = {r["body"]: r["n_obs"] for r in indicators.flatten.indicator_envelope_filter(rows).collect()}
    assert found == {body: n for body, n in bodies.items() if n}
    assert indicators.flatten.indicator_rows_flatten(rows, keep=("body",)).count() == 3
