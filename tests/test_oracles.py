"""Each query with expected-result SQL returns the same bag of rows as that SQL."""

from __future__ import annotations

import os

import pytest

from fxmart.plans import fx, indicators, quality, trading, transfer
from fxmart.plans.sql import oracle_queries
from tests.compare import diff, duckdb_over

# Query functions that have expected-result SQL, by query name.
JOBS = {
    "fx_batch_restatement": fx.fx_batch_restatement,
    "fx_indicator_strategy": trading.fx_indicator_strategy,
    "fx_comovement": trading.fx_comovement,
    "fx_suspect_rates": quality.fx_suspect_rates,
    "fx_rate_history": fx.fx_rate_history,
    "fx_indicator_asof": trading.fx_indicator_asof,
    "fx_checked_publish": quality.fx_checked_publish,
    "fx_strategy_backtest": trading.fx_strategy_backtest,
    "mart_integrity_check": quality.mart_integrity_check,
    "fx_strategy_by_indicator": trading.fx_strategy_by_indicator,
    "request_urls": indicators.request_urls,
    "stg_exchange_rate": fx.stg_exchange_rate,
    "fct_usd_avg": fx.fct_usd_avg,
    "dim_countries": fx.dim_countries,
    "fx_marts_refresh": fx.fx_marts_refresh,
    "check_not_null": quality.check_not_null,
    "check_between": quality.check_between,
    "check_accepted_values": quality.check_accepted_values,
    "check_date_format": quality.check_date_format,
    "fx_rate_changes": fx.fx_rate_changes,
    "fx_annual_change": fx.fx_annual_change,
    "fx_indicator_panel": indicators.fx_indicator_panel,
    "fx_indicator_correlation": indicators.fx_indicator_correlation,
    "indicator_dedup_latest": indicators.indicator_dedup_latest,
    "indicator_growth": indicators.indicator_growth,
    "indicator_latest_value": indicators.indicator_latest_value,
    "fct_worldbank": indicators.fct_worldbank,
    "observation_casts": indicators.observation_casts,
    "dim_indicators": indicators.dim_indicators,
    "indicator_marts_refresh": indicators.indicator_marts_refresh,
    "indicator_duplicate_report": indicators.indicator_duplicate_report,
    "indicator_renames": indicators.indicator_renames,
    "canonical_name": indicators.canonical_name,
    "stg_worldbank": indicators.stg_worldbank,
    "currency_country_code": fx.currency_country_code,
    "currency_name_lookup": fx.currency_name_lookup,
    "rate_to_decimal": fx.rate_to_decimal,
    "date_parts": fx.date_parts_of_dates,
    "month_start": fx.month_start_of_runs,
    "raw_table_scan": fx.raw_table_scan,
    "append_load": fx.append_load,
    "csv_export": fx.csv_export,
    "fx_freshness": fx.fx_freshness,
    "fx_stale_names": fx.fx_stale_names,
    "fx_refetched_months": fx.fx_refetched_months,
    "fx_missing_months": fx.fx_missing_months,
    "country_coverage": indicators.country_coverage,
    "request_grid": indicators.request_grid,
    "fx_rates_explode": fx.fx_rates_explode,
    "provenance_columns": fx.provenance_columns,
    "fx_stream_upsert": fx.fx_stream_upsert,
    "payload_quarantine": transfer.payload_quarantine,
    "indicator_envelope_filter": indicators.indicator_envelope_filter,
    "indicator_rows_flatten": indicators.indicator_rows_flatten,
    "drop_null_observations": indicators.drop_null_observations,
    "union_batches": indicators.union_batches,
    "indicator_payload_scan": indicators.indicator_payload_scan,
    "payload_error_log": indicators.payload_error_log,
    "load_reconciliation": indicators.load_reconciliation,
    "indicator_missing_pages": indicators.indicator_missing_pages,
    "indicator_request_coverage": indicators.indicator_request_coverage,
    "indicator_yearly_load": indicators.indicator_yearly_load,
    "indicator_keyed_load": indicators.indicator_keyed_load,
    "indicator_year_pivot": indicators.indicator_year_pivot,
    "keyed_upsert": fx.keyed_upsert,
    "fx_monthly_load": fx.fx_monthly_load,
    "staging_check_run": quality.staging_check_run,
    "check_suite": quality.check_suite,
    "currency_cross_rates": fx.currency_cross_rates,
    "fx_month_backfill": fx.fx_month_backfill,
    "fx_payload_scan": fx.fx_payload_scan,
    "fx_rate_volatility": fx.fx_rate_volatility,
    "fx_fetch_lag": fx.fx_fetch_lag,
    "indicator_country_coverage": indicators.indicator_country_coverage,
    "fx_indicator_lagged_correlation": indicators.fx_indicator_lagged_correlation,
}
SQL = oracle_queries()
CASES = sorted(n for n in JOBS if n in SQL)


def test_every_sql_file_has_a_job():
    missing = [n for n in SQL if n not in JOBS and not n.endswith("_exact")]
    assert not missing


FOLDERS = os.environ.get("ORACLE_FOLDERS", "sf0.01,odd").split(",")


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(spark, name, folder_name):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    con = duckdb_over(folder)
    report = diff(JOBS[name](spark, folder), con, SQL[name])
    assert report == "", report
