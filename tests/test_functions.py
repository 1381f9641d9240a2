"""Column functions on small hand-made inputs, including odd text."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxmart.functions import parsing
from fxmart.operators import staging


def one_column(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_rate_to_decimal_rounds_half_away_and_rejects_non_numbers(spark):
    cases = {
        "3.6725": Decimal("3.673"),
        "1e-05": Decimal("0.000"),
        "99999.9994": Decimal("99999.999"),
        "99999.9995": None,
        "abc": None,
        "N/A": None,
        "1,234.5": None,
        "": None,
        " 1.5 ": Decimal("1.500"),
        "\t2.25\n": Decimal("2.250"),
        "-0.0005": Decimal("-0.001"),
        "0.0005": Decimal("0.001"),
        "+.5": Decimal("0.500"),
        "2.5E2": Decimal("250.000"),
        "1e5": None,
        "Infinity": None,
        "0x10": None,
    }
    df = one_column(spark, list(cases)).select("s", parsing.rate_to_decimal("s").alias("r"))
    got = {r["s"]: r["r"] for r in df.collect()}
    assert got == cases


def test_date_parts_accepts_only_real_exact_dates(spark):
    cases = {
        "2024-02-29": (2024, 2, 29),
        "2024-02-30": (None, None, None),
        "2023-02-29": (None, None, None),
        "2024-1-1": (None, None, None),
        "2024/01/01": (None, None, None),
        "2024-13-45": (None, None, None),
        "2024-01-01\n": (None, None, None),
        "2024-01-01 00:00:00": (None, None, None),
        "": (None, None, None),
    }
    y, m, d = parsing.date_parts("s")
    df = one_column(spark, list(cases)).select("s", y, m, d)
    got = {r[0]: tuple(r[1:]) for r in df.collect()}
    assert got == cases


def test_parse_int_text(spark):
    cases = {"2023": 2023, " 1999": 1999, "+12": 12, "-7": -7, "2020Q1": None, "YR2001": None, "": None, "1.0": None}
    df = one_column(spark, list(cases)).select("s", parsing.parse_int_text("s").alias("y"))
    assert {r["s"]: r["y"] for r in df.collect()} == cases


def test_month_start(spark):
    df = one_column(spark, ["2024-01-15", "2021-05-31", "2024-02-01"]).select(parsing.month_start("s").alias("m"))
    assert [r["m"] for r in df.collect()] == ["2024-01-01", "2021-05-01", "2024-02-01"]


def test_local_timestamps_latest_first(spark):
    texts = ["2022-11-21T09:19:58.215560", "2022-11-21T09:19:58", "2022-11-21T09:19:59", "junk", None]
    df = one_column(spark, texts).select("s", parsing.latest_first(parsing.parse_local_timestamp("s")).alias("k"))
    ordered = [r["s"] for r in df.orderBy("k").collect()]
    assert ordered[:3] == ["2022-11-21T09:19:59", "2022-11-21T09:19:58.215560", "2022-11-21T09:19:58"]
    assert set(ordered[3:]) == {"junk", None}


@pytest.mark.parametrize(
    "fmt,good,bad",
    [
        ("%Y-%m-%d", ["2024-01-01", "2024-13-45"], ["2024-1-1", "2024/01/01", "", "2024-01-01\n"]),
        ("%Y/%m/%d", ["2024/01/01"], ["2024-01-01"]),
        ("%Y-%m-%d %H:%M:%S", ["2024-01-01 00:00:00"], ["2024-01-01T00:00:00"]),
    ],
)
def test_strftime_shape(spark, fmt, good, bad):
    pattern = parsing.strftime_shape(fmt)
    df = one_column(spark, good + bad).select("s", F.col("s").rlike(pattern).alias("ok"))
    got = {r["s"]: r["ok"] for r in df.collect()}
    assert all(got[g] for g in good)
    assert not any(got[b] for b in bad)


def test_unsupported_date_format_fails_before_reading():
    with pytest.raises(ValueError):
        parsing.strftime_shape("%d.%m.%Y")


def test_canonical_names_longest_prefix_both_ways(spark):
    rules = spark.createDataFrame(
        [("Egypt", "Egypt"), ("Gor", "Gor short"), ("Gorwib", "Gorwib long")], "prefix string, canonical_name string"
    )
    names = ["Egypt, Arab Rep.", "Egyptian X", "egypt", None, "Gorwibland", "Gorul", "Other"]
    expected = {
        "Egypt, Arab Rep.": "Egypt",
        "Egyptian X": "Egypt",
        "egypt": "egypt",
        None: None,
        "Gorwibland": "Gorwib long",
        "Gorul": "Gor short",
        "Other": "Other",
    }
    df = one_column(spark, names, "country_name")
    inline = staging.canonical_names(df, rules, "country_name", "c")
    assert {r["country_name"]: r["c"] for r in inline.collect()} == expected
    joined = staging.canonical_name_map(df, rules).collect()
    assert {r["country_name"]: r["canonical"] for r in joined} == {k: v for k, v in expected.items() if k is not None}


def test_raw_table_scan_of_missing_table_is_empty(spark, tmp_path):
    from fxmart.schemas import RAW_FX_COLUMNS, RAW_INDICATOR_SCHEMA
    from fxmart.sources.tables import raw_table_scan

    fx = raw_table_scan(spark, str(tmp_path / "never_written"))
    assert fx.columns == RAW_FX_COLUMNS and fx.count() == 0
    wb = raw_table_scan(spark, str(tmp_path / "never_written"), RAW_INDICATOR_SCHEMA)
    assert wb.schema == RAW_INDICATOR_SCHEMA and wb.count() == 0


def test_command_line_runs_a_job(spark, tiny, capsys):
    from fxmart.__main__ import main

    assert main(["fx.dim_countries", tiny]) == 0
    assert "fx.dim_countries:" in capsys.readouterr().out
