"""Data-check jobs over the staged FX rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.operators import marts, quality, staging
from fxmart.plans.warehouse import Warehouse
from fxmart.sources.tables import TableFolder


def _stg(t: TableFolder) -> DataFrame:
    return staging.stg_exchange_rate(t.read("exchange_rate_raw"), t.lookup("currency_lookup"))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the eight checked staged columns."""
    return quality.check_not_null(_stg(TableFolder(spark, source_dir)))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged values outside the lookup's lists, with counts."""
    t = TableFolder(spark, source_dir)
    return quality.check_accepted_values(_stg(t), t.lookup("currency_lookup"))


def check_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-range counts of rate, year, month and day."""
    return quality.check_between(_stg(TableFolder(spark, source_dir)))


def check_date_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged date texts not shaped %Y-%m-%d."""
    return quality.check_date_format(_stg(TableFolder(spark, source_dir)))


def staging_check_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared rule's failures and status over the staged rows (one scan)."""
    t = TableFolder(spark, source_dir)
    rules = quality.rules_from_table(t.lookup("check_rules"))
    return quality.staging_check_run(_stg(t), rules)


def check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared rule's failures and status for each incoming batch."""
    t = TableFolder(spark, source_dir)
    rules = quality.rules_from_table(t.lookup("check_rules"))
    stg = staging.stg_exchange_rate(t.read("fx_batch_rows"), t.lookup("currency_lookup"), keep=("batch_id",))
    return quality.check_suite(stg, rules)


def fx_checked_publish(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the yearly averages from the staged rows that pass every declared check.

    The other rows are set aside in ``exchange_rate_set_aside``, each once with
    the ``failed_rules``.  Both tables are rebuilt, so they add up to the raw
    table as it is now.  Returns the averages with the number of rows used.
    """
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    rules = quality.rules_from_table(t.lookup("check_rules"))
    raw = wh.raw("exchange_rate") if wh.has_raw("exchange_rate") else t.read("exchange_rate_raw")
    stg = staging.stg_exchange_rate(raw, t.lookup("currency_lookup"))
    judged = stg.withColumn("failed_rules", quality.failed_rules(rules, stg.columns))
    wh.create_table("staging", "exchange_rate_set_aside", judged.where(F.size("failed_rules") > 0))
    passing = judged.where(F.size("failed_rules") == 0)
    means = wh.materialize(marts.exact_mean_3dp(passing, ["country_code", "year"], "exchange_rate", "avg_usd_exchange_rate", rows="rows_used"), "checked_averages")
    wh.overwrite_mart("fct_usd_avg", means.select("country_code", "avg_usd_exchange_rate", "year"))
    return means.select("country_code", "year", "avg_usd_exchange_rate", "rows_used")


def fx_suspect_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rates of the wrong magnitude for their currency and year, which the declared checks let pass."""
    return quality.suspect_rates(_stg(TableFolder(spark, source_dir)))


def mart_integrity_check(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Seven checks on how the four marts fit together: unique keys, and dimension rows for all facts.

    A warehouse that has all four marts is checked as it is; otherwise they
    follow from the landed raw tables.  Each mart is read once and counted by
    its key; all its checks work on these counts.
    """
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    keys = {
        "dim_countries": ["country_code"],
        "dim_indicators": ["indicator_code"],
        "fct_usd_avg": ["country_code", "year"],
        "fct_worldbank": ["country_code", "indicator_code", "year"],
    }
    if all(wh.has("marts", name) for name in keys):
        found = {name: wh.mart(name) for name in keys}
    else:
        stg, observed = _stg(t), staging.stg_worldbank(t.read("indicator_raw"), t.lookup("name_rules"))
        found = {
            "dim_countries": marts.dim_countries(stg), "dim_indicators": marts.dim_indicators(observed),
            "fct_usd_avg": marts.fct_usd_avg(stg), "fct_worldbank": marts.fct_worldbank(observed),
        }
    counted = {name: wh.materialize(found[name].groupBy(*columns).agg(F.count("*").alias("n")), f"keys_{name}") for name, columns in keys.items()}
    links = [("fct_usd_avg", "country_code", "dim_countries"), ("fct_worldbank", "country_code", "dim_countries"), ("fct_worldbank", "indicator_code", "dim_indicators")]
    checks = [quality.repeated_keys(counted[name], name, columns) for name, columns in keys.items()]
    checks += [quality.missing_dimension_rows(counted[fact], fact, column, counted[dim]) for fact, column, dim in links]
    return reduce(DataFrame.union, checks)
