"""A correlation with a constant series is undefined, however its rows are spread."""

from __future__ import annotations

from fxmart.operators import series


def test_constant_rate_has_no_correlation(spark):
    years = range(1990, 2020)
    for rate in (0.709, 3.64):
        rates = spark.createDataFrame([("AAA", y, rate) for y in years], "country_code string, year int, avg_usd_exchange_rate double")
        values = spark.createDataFrame(
            [("AAA", y, "X", float(y % 7)) for y in years], "country_code string, year int, indicator_code string, value double"
        )
        row = series.fx_indicator_correlation(rates.repartition(7), values.repartition(5)).first()
        assert (row["n_years"], row["correlation"]) == (30, None)
