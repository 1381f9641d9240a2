"""Flatten landed API documents into raw-table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.functions.parsing import month_start
from fxmart.functions.payloads import (
    fx_payload_reason,
    fx_rates_variant,
    indicator_contributes,
    indicator_data,
    number_text,
    parse_body,
    variant_text,
)
from fxmart.operators.staging import currency_name_lookup
from fxmart.schemas import FX_SOURCE_LABEL, RAW_INDICATOR_COLUMNS


def with_fx_parse(payloads: DataFrame) -> DataFrame:
    """Add ``_v`` (parsed body) and ``reason`` (NULL for a usable rates document)."""
    v = parse_body("body")
    return payloads.withColumn("_v", v).withColumn(
        "reason", fx_payload_reason(F.col("http_status"), F.col("_v"))
    )


def usable_fx_payloads(payloads: DataFrame) -> DataFrame:
    """Rates payloads with status 200 whose body is an object with a rates object."""
    return with_fx_parse(payloads).where(F.col("reason").isNull())


def fx_payload_scan(payloads: DataFrame) -> DataFrame:
    """One parsed row per usable rates document.

    ``ts`` is the document's integer timestamp; ``rates`` maps each currency
    key to its value as decimal(38,18), NULL for JSON null or non-numeric text.
    """
    p = usable_fx_payloads(payloads)
    rates = F.transform_values(
        fx_rates_variant(F.col("_v")),
        lambda _k, x: F.try_variant_get(x, "$", "decimal(38,18)"),
    )
    return p.select(
        "payload_id",
        "run_date",
        "fetched_at",
        F.try_variant_get(F.col("_v"), "$.timestamp", "bigint").alias("ts"),
        rates.alias("rates"),
    )


def provenance_columns(payloads: DataFrame) -> DataFrame:
    """Source label and epoch text of each usable rates document."""
    p = usable_fx_payloads(payloads)
    return p.select(
        "payload_id",
        F.lit(FX_SOURCE_LABEL).alias("source"),
        F.try_variant_get(F.col("_v"), "$.timestamp", "bigint").cast("string").alias("date_timestamp"),
    )


def fx_rates_explode(payloads: DataFrame, lookup: DataFrame, keep: tuple[str, ...] = ("payload_id",)) -> DataFrame:
    """One raw exchange-rate row per rates entry of every usable document.

    NULL rates and currencies missing from the lookup are kept.  The row's
    ``date`` is the month start of the run date, not the document timestamp.
    Columns in ``keep`` are carried from the payload (for ordering batches).
    """
    p = usable_fx_payloads(payloads)
    entries = p.select(
        *keep,
        F.try_variant_get(F.col("_v"), "$.timestamp", "bigint").cast("string").alias("date_timestamp"),
        month_start(F.col("run_date")).alias("date"),
        F.explode(fx_rates_variant(F.col("_v"))).alias("country_currency_code", "_rate"),
    )
    rows = entries.select(
        *keep,
        "country_currency_code",
        number_text(F.col("_rate")).alias("usd_exchange_rate"),
        "date_timestamp",
        "date",
        F.lit(FX_SOURCE_LABEL).alias("source"),
    )
    named = currency_name_lookup(rows, lookup, out="country_name")
    return named.select(
        *keep,
        "country_name",
        "country_currency_code",
        "usd_exchange_rate",
        "date_timestamp",
        "date",
        "source",
    )


def indicator_envelope_filter(payloads: DataFrame) -> DataFrame:
    """Indicator pages whose envelope's second element is a non-empty array.

    The HTTP status is not consulted.  ``n_obs`` is that array's length.
    """
    v = parse_body("body")
    return payloads.where(indicator_contributes(v)).withColumn("_data", indicator_data(v)).withColumn(
        "n_obs", F.size("_data").cast("int")
    )


def indicator_rows_flatten(payloads: DataFrame, keep: tuple[str, ...] = ("payload_id",)) -> DataFrame:
    """One row per observation of every contributing indicator page.

    Fields map from the response: ``countryiso3code``, ``country.value``,
    ``indicator.id``, ``indicator.value``, ``date``, ``value``.  Missing
    fields and empty text become NULL; NULL values are kept here.
    """
    contributing = indicator_envelope_filter(payloads)
    # No array is empty here.  The inner form would test that once more, and parse every body again for it.
    obs = contributing.select(*keep, F.posexplode_outer("_data").alias("obs_index", "_o"))
    o = F.col("_o")
    return obs.select(
        *keep,
        F.col("obs_index").cast("int").alias("obs_index"),
        variant_text(o, "$.countryiso3code").alias("country_code"),
        variant_text(o, "$.country.value").alias("country_name"),
        variant_text(o, "$.indicator.id").alias("indicator_code"),
        variant_text(o, "$.indicator.value").alias("indicator_name"),
        variant_text(o, "$.date").alias("year"),
        F.try_variant_get(o, "$.value", "double").alias("value"),
    )


def drop_null_observations(df: DataFrame, col: str = "value") -> DataFrame:
    """Drop observations whose value is NULL; zero and negative values stay."""
    return df.where(F.col(col).isNotNull())


def indicator_raw_rows(payloads: DataFrame, date_retrieved: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw indicator rows of the contributing pages, NULL observations dropped.

    ``date_retrieved`` is one ISO local time for the whole run.
    """
    flat = drop_null_observations(indicator_rows_flatten(payloads, keep=("payload_id", *keep)))
    return flat.select(
        *keep,
        *[c for c in RAW_INDICATOR_COLUMNS if c != "date_retrieved"],
        F.lit(date_retrieved).alias("date_retrieved"),
    )


def country_batches(observations: DataFrame, by: str = "country_request") -> DataFrame:
    """Row count of each non-empty per-request batch of observations."""
    return observations.groupBy(by).agg(F.count(F.lit(1)).alias("row_count"))
