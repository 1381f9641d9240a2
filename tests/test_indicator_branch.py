"""The indicator branch on hand-made pages: envelope, flatten, stage, marts."""

from __future__ import annotations

from fxmart.operators import flatten, marts, staging
from fxmart.schemas import RAW_INDICATOR_COLUMNS
from tests.fixture_rows import INDICATOR_BODY, INDICATOR_PAYLOAD_DDL, indicator_payload


def pages(spark, bodies):
    return spark.createDataFrame(
        [indicator_payload(i + 1, b) for i, b in enumerate(bodies)], INDICATOR_PAYLOAD_DDL
    )


def rules(spark):
    return spark.createDataFrame([("Egypt", "Egypt")], "prefix string, canonical_name string")


def test_null_observation_dropped_and_name_canonical(spark):
    rows = flatten.indicator_raw_rows(pages(spark, [INDICATOR_BODY]), "2026-01-01T00:00:00")
    got = sorted((r["year"], r["value"]) for r in rows.collect())
    assert got == [("2022", 0.0), ("2023", 33.5)]
    stg = staging.stg_worldbank(rows, rules(spark)).collect()
    assert {r["country_name"] for r in stg} == {"Egypt"}
    assert {r["year"] for r in stg} == {2022, 2023}


def test_loaded_twice_gives_repeated_facts_and_one_dimension_row(spark):
    rows = flatten.indicator_raw_rows(pages(spark, [INDICATOR_BODY, INDICATOR_BODY]), "2026-01-01T00:00:00")
    stg = staging.stg_worldbank(rows, rules(spark))
    assert marts.fct_worldbank(stg).count() == 4
    assert marts.dim_indicators(stg).count() == 1
    renamed = INDICATOR_BODY.replace("Inflation, consumer prices (annual %)", "Inflation (renamed)")
    both = flatten.indicator_raw_rows(pages(spark, [INDICATOR_BODY, renamed]), "2026-01-01T00:00:00")
    assert marts.dim_indicators(both).count() == 2


def test_unusable_envelopes_give_no_rows_and_no_error(spark):
    # Made-up error, empty, HTML and truncated bodies.
    bodies = ['[{"message":"bad"}]', '[{"page":0},null]', '[{"page":1},[]]', "<html>502</html>", '[{"page":1},[{"x"']
    p = pages(spark, bodies)
    assert flatten.indicator_envelope_filter(p).count() == 0
    assert flatten.indicator_raw_rows(p, "2026-01-01T00:00:00").count() == 0


def test_large_value_keeps_double_precision(spark):
    body = INDICATOR_BODY.replace('"value":33.5', '"value":476747720364.742')
    rows = flatten.indicator_raw_rows(pages(spark, [body]), "2026-01-01T00:00:00").collect()
    assert 476747720364.742 in {r["value"] for r in rows}


def test_flatten_maps_fields_and_empty_text_to_null(spark):
    body = (
        '[{"page":1},[{"countryiso3code":"","country":{"value":"Region X"},'
        '"indicator":{"id":"AB.CD","value":"Thing"},"date":"2020","value":"12.5"},{"date":2019}]]'
    )
    rows = flatten.indicator_rows_flatten(pages(spark, [body])).orderBy("obs_index").collect()
    assert rows[0]["country_code"] is None and rows[0]["country_name"] == "Region X"
    assert rows[0]["indicator_code"] == "AB.CD" and rows[0]["value"] == 12.5
    assert rows[1]["year"] == "2019" and rows[1]["value"] is None
    assert [c for c in RAW_INDICATOR_COLUMNS if c != "date_retrieved"] == [
        c for c in flatten.indicator_raw_rows(pages(spark, [body]), "t").columns if c != "date_retrieved"
    ]
