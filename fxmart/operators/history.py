"""Every revision of a monthly rate, with the period in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxmart.functions.parsing import NUMBER_RE, month_start, strip_outer
from fxmart.functions.payloads import fx_rates_variant, number_text
from fxmart.operators.flatten import usable_fx_payloads

KEYS = ["country_currency_code", "date"]


def fetched_rates(payloads: DataFrame) -> DataFrame:
    """The rate of each currency and month in each usable rates document; null if it is not a number."""
    entries = usable_fx_payloads(payloads).select(
        "payload_id", "fetched_at", month_start(F.col("run_date")).alias("date"), F.explode(fx_rates_variant(F.col("_v"))).alias("country_currency_code", "_rate")
    )
    text = strip_outer(number_text(F.col("_rate")))
    return entries.select(*KEYS, "fetched_at", "payload_id", F.when(text.rlike(NUMBER_RE), text.try_cast("double")).alias("rate"))


def one_per_fetch(fetched: DataFrame) -> DataFrame:
    """Of fetches at the same time, the one with the highest payload id counts."""
    return fetched.groupBy(*KEYS, "fetched_at").agg(F.max(F.struct("payload_id", "rate")).alias("_last")).select(*KEYS, "fetched_at", "_last.*")


def rate_versions(fetches: DataFrame) -> DataFrame:
    """Runs of equal rates: the fetch that started each, and when the next one took its place.

    ``fetches`` has one row for each key and fetch time.  A window holds the
    fetches of one currency and month.
    """
    in_order = Window.partitionBy(*KEYS).orderBy("fetched_at")
    same = F.col("rate").eqNullSafe(F.lag("rate").over(in_order)) & (F.row_number().over(in_order) > 1)
    starts = fetches.withColumn("_same", same).where("not _same")
    return starts.select(
        *KEYS, "rate", "payload_id", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_order).alias("valid_to")
    )
