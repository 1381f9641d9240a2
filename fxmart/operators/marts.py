"""Marts: the yearly-average fact, the observation fact and two dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_sums(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group of ``df``: ``milli``, the sum of a decimal(p,3) column in thousandths, its number ``n`` of values, and all ``rows``.

    The aggregate is map-side combinable, so a hot key costs one partial row
    per task.  Sums of parts of a group add up to those of the whole.
    """
    milli = (F.col(value) * F.lit(1000)).cast("decimal(18,0)")
    return df.groupBy(*keys).agg(F.sum(milli).alias("milli"), F.count(value).alias("n"), F.count("*").alias("rows"))


def mean_of_sums(milli: str, n: str) -> Column:
    """The mean ``m / n`` of integer thousandths, rounded once, half away from zero, to 3 decimals; NULL without values.

    That is ``(2|m| + n) div 2n`` with the sign of ``m``.
    """
    q = F.expr(
        f"CASE WHEN {n} = 0 THEN NULL "
        f"WHEN {milli} < 0 THEN -((2 * (-{milli}) + {n}) div (2 * {n})) "
        f"ELSE (2 * {milli} + {n}) div (2 * {n}) END"
    )
    return (q.cast("decimal(18,0)") / F.lit(1000)).cast("decimal(10,3)")


def exact_mean_3dp(df: DataFrame, keys: list[str], value: str, out: str, rows: str | None = None) -> DataFrame:
    """Group ``df`` and average a decimal(p,3) column exactly.

    NULL values are ignored; a group of NULLs averages to NULL.  With
    ``rows``, a column of that name counts the rows of each group.
    """
    sums = exact_sums(df, keys, value)
    return sums.select(*keys, mean_of_sums("milli", "n").alias(out), *([F.col("rows").alias(rows)] if rows else []))


def compared_means(earlier: DataFrame, later: DataFrame, keys: list[str]) -> DataFrame:
    """Each group's mean before and after, from :func:`exact_sums` of its parts; ``is_new`` if it had no rows before.

    Groups are never lost between the two.  NULL keys match each other.
    """
    sides = earlier.withColumn("side", F.lit("old")).unionByName(later.withColumn("side", F.lit("new")))
    total = lambda side, c: F.sum(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{c}")
    sums = sides.groupBy(*keys).agg(*(total(side, c) for side in ("old", "new") for c in ("milli", "n")))
    means = [mean_of_sums(f"{side}_milli", f"{side}_n").alias(f"{side}_avg") for side in ("old", "new")]
    return sums.select(*keys, F.col("old_n").isNull().alias("is_new"), *means)


def fct_usd_avg(stg: DataFrame) -> DataFrame:
    """Unweighted yearly mean USD rate per (country_code, year), 3 decimals.

    Unmapped currencies share one NULL-country group per year; rows with no
    readable date share one NULL-year group per country.
    """
    m = exact_mean_3dp(stg, ["country_code", "year"], "exchange_rate", "avg_usd_exchange_rate")
    return m.select("country_code", "avg_usd_exchange_rate", "year")


def dim_countries(stg_fx: DataFrame) -> DataFrame:
    """Distinct (country_code, country_name, country_currency_code) of the FX side."""
    return stg_fx.select("country_code", "country_name", "country_currency_code").distinct()


def fct_worldbank(stg_wb: DataFrame) -> DataFrame:
    """Observation fact: (country_code, indicator_code, year, indicator_value), repeats kept."""
    return stg_wb.select("country_code", "indicator_code", "year", "indicator_value")


def dim_indicators(df: DataFrame) -> DataFrame:
    """Distinct (indicator_code, indicator_name); a renamed indicator gives two rows."""
    return df.select("indicator_code", "indicator_name").distinct()
