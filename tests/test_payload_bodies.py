"""Landed bodies that are almost JSON, and the rank of repeated fetches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxmart.functions.payloads import parse_body
from fxmart.operators.reports import fx_refetched_months
from fxmart.sources.tables import TableFolder

# Bodies made up for the test, most of them damaged on purpose.
VALID = ['{"rates":{"A":1}}', " [1,[2]] \n", "null", '"x"', '{"a":1,"a":2}', '{"a":"] junk"}']
BROKEN = ['{"rates":{"A":1}} junk', '{"a":1}{"b":2}', '{"a":1}]', "1],[2", "1, 2", '{"a":1', "<html>", "", "  ", None]


@pytest.mark.parametrize(("bodies", "valid"), [(VALID, True), (BROKEN, False)])
def test_only_whole_json_values_are_parsed(spark, tmp_path, bodies, valid):
    TableFolder(spark, str(tmp_path))
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = rows.select("body", parse_body("body").isNotNull().alias("valid")).collect()
    assert {r["body"]: r["valid"] for r in got} == dict.fromkeys(bodies, valid)


def test_last_value_of_a_repeated_key_counts(spark, tmp_path):
    TableFolder(spark, str(tmp_path))
    row = spark.createDataFrame([('{"a":1,"a":2}',)], "body string")
    assert row.select(F.try_variant_get(parse_body("body"), "$.a", "int")).first()[0] == 2


def test_fetches_are_ranked_across_hours_and_ties(spark):
    at = lambda hour, minute=0: dt.datetime(2024, 3, 1, hour, minute)
    rows = [
        (5, "2024-02-10", at(9, 30)),
        (4, "2024-02-01", at(9, 30)),
        (3, "2024-02-29", at(9, 10)),
        (2, "2024-02-03", at(7)),
        (1, "2024-02-03", at(23)),
        (6, "2024-01-03", at(9)),
    ]
    got = fx_refetched_months(spark.createDataFrame(rows, "payload_id long, run_date string, fetched_at timestamp")).collect()
    assert {(r["payload_id"], r["date"], r["fetch_no"], r["fetches"]) for r in got} == {
        (p, "2024-02-01", n, 5) for n, p in enumerate([2, 3, 4, 5, 1], 1)
    }
