"""Trading jobs: back-tests of the monthly rates, and their relation to the indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxmart.operators import series, staging, trading
from fxmart.sources.tables import TableFolder


def _staged(t: TableFolder) -> DataFrame:
    return staging.stg_exchange_rate(t.read("exchange_rate_raw"), t.lookup("currency_lookup"))


def _growth(t: TableFolder) -> DataFrame:
    return series.indicator_growth(series.indicator_dedup_latest(t.read("indicator_raw")))


def fx_strategy_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly return of a trend-following strategy on each currency, beside that of holding it."""
    return trading.strategy_returns(trading.monthly_rates(_staged(TableFolder(spark, source_dir))))


def fx_strategy_by_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean strategy return in the years in which each indicator rose, and in which it fell."""
    return trading.returns_by_indicator(fx_strategy_backtest(spark, source_dir), _growth(TableFolder(spark, source_dir)))


def fx_indicator_strategy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly return of trading on the growth of each indicator two years before."""
    return trading.returns_on_signals(fx_strategy_backtest(spark, source_dir), _growth(TableFolder(spark, source_dir)))


def fx_comovement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How closely the currencies of every two countries move together, month by month."""
    return trading.comovement(trading.monthly_rates(_staged(TableFolder(spark, source_dir))))


def fx_indicator_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rates with the indicator values that were already known then."""
    t = TableFolder(spark, source_dir)
    return trading.indicators_as_of(trading.monthly_rates(_staged(t)), t.read("indicator_raw"))


def fx_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One linear model of the yearly rate change on the growth of all active indicators."""
    t = TableFolder(spark, source_dir)
    return trading.change_drivers(series.fx_annual_change(series.yearly_rates(_staged(t))), _growth(t), t.lookup("indicator_catalog"))
