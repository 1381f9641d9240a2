"""Declared schemas of the raw tables, staged relations and marts."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw exchange-rate table: every column is text, as landed.
RAW_FX_COLUMNS = [
    "country_name",
    "country_currency_code",
    "usd_exchange_rate",
    "date_timestamp",
    "date",
    "source",
]
RAW_FX_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_FX_COLUMNS])

# Raw indicator table: text except the observation value.
RAW_INDICATOR_COLUMNS = [
    "country_code",
    "country_name",
    "indicator_code",
    "indicator_name",
    "year",
    "value",
    "date_retrieved",
]
RAW_INDICATOR_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("indicator_name", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("date_retrieved", T.StringType()),
    ]
)

# Fixed provenance label of rows loaded from the rates API.
FX_SOURCE_LABEL = "open_exchange_rates"

STG_FX_COLUMNS = [
    "country_code",
    "country_name",
    "country_currency_code",
    "exchange_rate",
    "date",
    "year",
    "month",
    "day",
]

STG_INDICATOR_COLUMNS = [
    "country_code",
    "country_name",
    "indicator_code",
    "indicator_name",
    "year",
    "indicator_value",
]
