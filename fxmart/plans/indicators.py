"""Indicator jobs and reports: from landed pages and the raw table to marts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.functions.parsing import parse_int_text
from fxmart.operators import flatten, marts, merge, reports, series, staging
from fxmart.plans.warehouse import Warehouse
from fxmart.schemas import RAW_INDICATOR_COLUMNS, RAW_INDICATOR_SCHEMA
from fxmart.sources import transfer_csv
from fxmart.sources.tables import TableFolder


def run_timestamp() -> str:
    """The retrieval time stamped on a run's rows: local ISO time with microseconds."""
    return datetime.now().isoformat(timespec="microseconds")


def _current(t: TableFolder) -> DataFrame:
    return series.indicator_dedup_latest(t.read("indicator_raw"))


# staging, marts and scalar functions ---------------------------------------------------------

def stg_worldbank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged indicator rows (every raw row, typed, canonical names)."""
    t = TableFolder(spark, source_dir)
    return staging.stg_worldbank(t.read("indicator_raw"), t.lookup("name_rules"))


def fct_worldbank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observation fact of the raw indicator table, repeats kept."""
    raw = TableFolder(spark, source_dir).read("indicator_raw")
    return raw.select(
        "country_code", "indicator_code",
        parse_int_text(F.col("year")).alias("year"), F.col("value").alias("indicator_value"),
    )


def dim_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator dimension of the raw indicator table."""
    return marts.dim_indicators(TableFolder(spark, source_dir).read("indicator_raw"))


def observation_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct year text with its integer reading."""
    raw = TableFolder(spark, source_dir).read("indicator_raw")
    texts = raw.select(F.col("year").alias("year_text")).where(F.col("year_text").isNotNull()).distinct()
    return texts.select("year_text", parse_int_text(F.col("year_text")).alias("year"))


def canonical_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct country name with its canonical name under the prefix rules."""
    t = TableFolder(spark, source_dir)
    names = t.read("indicator_raw").select("country_name").where(F.col("country_name").isNotNull()).distinct()
    return staging.canonical_names(names, t.lookup("name_rules"), "country_name", "canonical")


# payload reading -----------------------------------------------------------------------------

def indicator_payload_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed page under the envelope schema, errors as rows."""
    return reports.indicator_payload_scan(TableFolder(spark, source_dir).read("indicator_payloads"))


def indicator_envelope_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages that carry observations, with their observation count."""
    p = flatten.indicator_envelope_filter(TableFolder(spark, source_dir).read("indicator_payloads"))
    return p.select("payload_id", "n_obs")


def indicator_rows_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per observation of every contributing page, NULL values included."""
    return flatten.indicator_rows_flatten(TableFolder(spark, source_dir).read("indicator_payloads"))


def drop_null_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flattened observations that carry a value."""
    return flatten.drop_null_observations(indicator_rows_flatten(spark, source_dir))


def union_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each country's non-empty batch of observations."""
    p = TableFolder(spark, source_dir).read("indicator_payloads")
    obs = flatten.drop_null_observations(flatten.indicator_rows_flatten(p, keep=("payload_id", "country_request")))
    return flatten.country_batches(obs, "country_request")


def request_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every lookup country paired with every active indicator."""
    t = TableFolder(spark, source_dir)
    return reports.request_grid(t.lookup("currency_lookup"), t.lookup("indicator_catalog"))


def request_urls(spark: SparkSession, source_dir: str, fx_base: str = "https://openexchangerates.org/api", indicator_base: str = "https://api.worldbank.org/v2") -> DataFrame:
    """Request URLs of the rates API and the indicator API under their URL prefixes."""
    t = TableFolder(spark, source_dir)
    return reports.request_urls(
        t.read("fx_payloads"), t.lookup("currency_lookup"), t.lookup("indicator_catalog"), fx_base, indicator_base
    )


# analytics -----------------------------------------------------------------------------------

def indicator_dedup_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current observation per country, indicator and year."""
    return _current(TableFolder(spark, source_dir))


def indicator_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year growth of every current indicator value."""
    return series.indicator_growth(_current(TableFolder(spark, source_dir)))


def indicator_latest_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest year and value of every (country, indicator) series."""
    return series.indicator_latest_value(_current(TableFolder(spark, source_dir)))


def indicator_year_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-year map of the active indicators' current values."""
    t = TableFolder(spark, source_dir)
    return series.indicator_year_pivot(_current(t), t.lookup("indicator_catalog"))


def _rates(t: TableFolder) -> DataFrame:
    stg = staging.stg_exchange_rate(t.read("exchange_rate_raw"), t.lookup("currency_lookup"))
    return series.yearly_rates(stg)


def fx_indicator_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-year panel of the yearly rate and each indicator's current value."""
    t = TableFolder(spark, source_dir)
    return series.fx_indicator_panel(_rates(t), _current(t))


def fx_indicator_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of the yearly rate with each indicator, per country."""
    t = TableFolder(spark, source_dir)
    return series.fx_indicator_correlation(_rates(t), _current(t))


# reports -------------------------------------------------------------------------------------

def indicator_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations loaded more than once."""
    return reports.indicator_duplicate_report(TableFolder(spark, source_dir).read("indicator_raw"))


def indicator_renames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator codes loaded under more than one name."""
    return reports.indicator_renames(TableFolder(spark, source_dir).read("indicator_raw"))


def country_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries on the FX side, the indicator side, or both."""
    t = TableFolder(spark, source_dir)
    stg = staging.stg_exchange_rate(t.read("exchange_rate_raw"), t.lookup("currency_lookup"))
    return reports.country_coverage(marts.dim_countries(stg), t.read("indicator_raw"))


def indicator_request_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed and usable pages of every default request."""
    t = TableFolder(spark, source_dir)
    grid = reports.request_grid(t.lookup("currency_lookup"), t.lookup("indicator_catalog"))
    return reports.indicator_request_coverage(grid, t.read("indicator_payloads"))


def payload_error_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages that yield no observations, with reason and API message."""
    return reports.payload_error_log(TableFolder(spark, source_dir).read("indicator_payloads"))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years expected from the pages against years loaded in the raw table."""
    t = TableFolder(spark, source_dir)
    return reports.load_reconciliation(t.read("indicator_payloads"), t.read("indicator_raw"))


def indicator_missing_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages of multi-page responses that were never landed."""
    return reports.indicator_missing_pages(TableFolder(spark, source_dir).read("indicator_payloads"))


# loads ---------------------------------------------------------------------------------------

def publish_indicator_staging(wh: Warehouse, name_rules: DataFrame) -> DataFrame:
    """(Re)publish the indicator staging view over the warehouse's raw indicator table."""
    rules = wh.register_lookup("name_rules", name_rules)
    sql = staging.stg_worldbank_sql(wh.table_name("raw", "world_bank_raw"), rules)
    return wh.publish_view("stg_worldbank", sql)


def publish_indicator_marts(wh: Warehouse, stg: DataFrame) -> None:
    """Rebuild both indicator marts from the staged rows."""
    wh.overwrite_mart("fct_worldbank", marts.fct_worldbank(stg))
    wh.overwrite_mart("dim_indicators", marts.dim_indicators(stg))


def indicator_yearly_load(
    spark: SparkSession, source_dir: str, date_retrieved: str | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """The yearly indicator job.

    Contributing pages are flattened, NULL observations dropped and the rows
    appended to the raw table (nothing is written when no row remains); the
    staging view is republished and the fact and dimension rebuilt.  Returns
    the fact mart.
    """
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    wh.create_raw("world_bank_raw", RAW_INDICATOR_SCHEMA, seed=t.read("indicator_raw"))
    append_observations(wh, t.read("indicator_payloads"), date_retrieved or run_timestamp())
    publish_indicator_marts(wh, publish_indicator_staging(wh, t.lookup("name_rules")))
    return wh.mart("fct_worldbank")


def append_observations(wh: Warehouse, pages: DataFrame, date_retrieved: str) -> None:
    """Append the non-null observations of the contributing pages; write nothing if none.

    The flattened rows are written once to the run folder, so the pages are
    parsed a single time for both the emptiness check and the append.
    """
    rows = wh.materialize(flatten.indicator_raw_rows(pages, date_retrieved), "observations")
    if not rows.isEmpty():
        wh.append("world_bank_raw", rows)


def indicator_marts_refresh(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild only the indicator marts from the current raw table; returns the dimension."""
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    raw = wh.raw("world_bank_raw") if wh.has_raw("world_bank_raw") else t.read("indicator_raw")
    publish_indicator_marts(wh, staging.stg_worldbank(raw, t.lookup("name_rules")))
    return wh.mart("dim_indicators")


KEYED_COLUMNS = ["country_code", "country_name", "indicator_code", "indicator_name", "year", "value", "payload_id"]


def keyed_observations(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable, quarantined) non-null observations for the keyed indicator table."""
    obs = flatten.drop_null_observations(
        flatten.indicator_rows_flatten(payloads, keep=("payload_id", "fetched_at"))
    )
    reason = (
        F.when(F.col("country_code").isNull() | (F.col("country_code") == ""), "no_country")
        .when(F.col("indicator_code").isNull(), "no_indicator")
        .when(parse_int_text(F.col("year")).isNull(), "bad_year")
    )
    return obs.where(reason.isNull()), obs.where(reason.isNotNull()).withColumn("reason", reason)


def merge_keyed_observations(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Latest observation per (country, indicator, year text) by fetch time, then payload id."""
    both = existing.unionByName(incoming.select(*existing.columns))
    return merge.latest_per_key(
        both,
        keys=["country_code", "indicator_code", "year"],
        value_cols=["country_name", "indicator_name", "value", "payload_id", "fetched_at", "obs_index"],
        order_cols=["fetched_at", "payload_id", "obs_index"],
    )


def indicator_keyed_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Idempotent indicator load into a table keyed on (country, indicator, year)."""
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    good, quarantined = keyed_observations(t.read("indicator_payloads"))
    wh.append_new("raw", "indicator_observation_quarantine", quarantined, ["payload_id", "obs_index"])
    schema = good.select(*KEYED_COLUMNS, "fetched_at", "obs_index").schema
    existing = wh.create_raw("world_bank_keyed", schema)
    table = wh.write_version("world_bank_keyed", merge_keyed_observations(existing, good))
    return table.select(*KEYED_COLUMNS)


def indicator_csv_extract(
    spark: SparkSession, source_dir: str, date_retrieved: str | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the flattened non-null observations as gzipped transfer CSV and read them back."""
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    rows = flatten.indicator_raw_rows(t.read("indicator_payloads"), date_retrieved or run_timestamp())
    path = wh.scratch_path("extract_world_bank_raw")
    transfer_csv.csv_export(rows, path, RAW_INDICATOR_COLUMNS)
    return transfer_csv.csv_read(spark, path, RAW_INDICATOR_SCHEMA)


def indicator_stream_append(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Run the indicator append stream over the landed page files until caught up."""
    from fxmart.streaming.loads import start_indicator_stream_append

    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    table_path = f"{wh.root}/raw/world_bank_raw_stream"
    query = start_indicator_stream_append(spark, t.root, table_path, f"{wh.root}/checkpoints/indicators")
    query.awaitTermination()
    return spark.read.parquet(table_path).select(*RAW_INDICATOR_COLUMNS)


def staging_views(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish both staging relations as views over warehouse raw tables.

    The raw tables are created from the landed raw tables; the views keep
    their SQL, so later appends and new raw versions show through them
    without a rebuild.  Returns, per view, its name, the raw table it reads
    and the rows it shows now.
    """
    from fxmart.plans.fx import create_fx_raw, publish_fx_staging

    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    create_fx_raw(wh, seed=t.read("exchange_rate_raw"))
    wh.create_raw("world_bank_raw", RAW_INDICATOR_SCHEMA, seed=t.read("indicator_raw"))
    fx_view = publish_fx_staging(wh, t.lookup("currency_lookup"))
    wb_view = publish_indicator_staging(wh, t.lookup("name_rules"))

    def summary(view: DataFrame, name: str, raw: str) -> DataFrame:
        return view.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(wh.view_name(name)).alias("view_name"),
            F.lit(wh.table_name("raw", raw)).alias("raw_table"),
            "row_count",
        )

    return summary(fx_view, "stg_exchange_rate", "exchange_rate").unionByName(
        summary(wb_view, "stg_worldbank", "world_bank_raw")
    )


PageFetch = Callable[[DataFrame], DataFrame]


def indicator_page_urls(missing: DataFrame, base: str) -> DataFrame:
    """The URL of each missing page of an indicator request."""
    return missing.withColumn(
        "url",
        F.concat(
            F.lit(base + "/countries/"), F.col("country_request"), F.lit("/indicators/"), F.col("indicator_request"),
            F.lit("?format=json&per_page="), F.col("per_page").cast("string"), F.lit("&page="), F.col("page").cast("string"),
        ),
    )


def http_page_fetch(fetch, base: str, pause_seconds: float = 1.0, tasks: int | None = None) -> PageFetch:
    """A page fetcher that calls ``fetch(url)`` on the executors for every missing page."""
    from fxmart.sources.api import fetch_documents

    def run(missing: DataFrame) -> DataFrame:
        docs = fetch_documents(indicator_page_urls(missing, base), fetch, pause_seconds=pause_seconds, tasks=tasks)
        return docs.where(F.col("body").isNotNull()).select(
            "country_request", "indicator_request", "page", "per_page", "http_status", "fetched_at", "body"
        )

    return run


def table_page_fetch(api_pages: DataFrame) -> PageFetch:
    """A page fetcher that looks the missing pages up in a table of API answers."""
    request = ["country_request", "indicator_request", "per_page", "page"]

    def run(missing: DataFrame) -> DataFrame:
        return api_pages.join(missing.select(*request).distinct(), request).select(
            *request, "http_status", F.current_timestamp().alias("fetched_at"), "body"
        )

    return run


def complete_indicator_pages(spark: SparkSession, payloads: DataFrame, fetch_pages: PageFetch, wh: Warehouse) -> DataFrame:
    """Fetch missing pages round after round until none is missing or a round lands no usable page.

    Every round lists the missing pages of the landed set, fetches them, and
    appends what came back to the warehouse's landed-page table with fresh
    payload ids; the next round starts from that table, as a new page may
    tell that its series has grown.  Each page is parsed once, when it lands:
    the rounds read the table ``indicator_page_headers``, which the warehouse
    keeps beside the pages.  Returns the final landed set.
    """
    cols = payloads.columns
    landed = wh.create_table("raw", "indicator_pages", payloads.select(*cols))
    headers = wh.create_table("raw", "indicator_page_headers", reports.indicator_page_headers(landed))
    while True:
        missing = wh.materialize(reports.missing_pages(headers), "missing_pages")
        if missing.isEmpty():
            return landed
        top = headers.agg(F.max("payload_id")).scalar()
        fetched = fetch_pages(missing).withColumn(
            "payload_id", F.coalesce(top, F.lit(0)) + 1 + F.monotonically_increasing_id()
        )
        fetched = wh.materialize(fetched.select(*cols), "fetched_pages")
        wh.append("indicator_pages", fetched)
        landed = wh.raw("indicator_pages")
        new = wh.materialize(reports.indicator_page_headers(fetched), "fetched_headers")
        wh.append("indicator_page_headers", new)
        headers = wh.raw("indicator_page_headers")
        if new.where("usable").isEmpty():
            return landed


def indicator_page_completion(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Complete every multi-page request from the landed API answers, then load the series."""
    answers = TableFolder(spark, source_dir).read("indicator_api_pages")
    return indicator_page_completion_load(spark, source_dir, table_page_fetch(answers), warehouse=warehouse)


def indicator_page_completion_load(
    spark: SparkSession,
    source_dir: str,
    fetch_pages: PageFetch,
    date_retrieved: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Complete every multi-page request, then load the complete series.

    The landed pages are completed with :func:`complete_indicator_pages`;
    the non-null observations of every contributing page are appended to
    the raw indicator table and the indicator marts rebuilt.  Returns, per
    request, its page count and how many of its pages are now landed.
    """
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    landed = complete_indicator_pages(spark, t.read("indicator_payloads"), fetch_pages, wh)
    wh.create_raw("world_bank_raw", RAW_INDICATOR_SCHEMA, seed=t.read("indicator_raw"))
    append_observations(wh, landed, date_retrieved or run_timestamp())
    publish_indicator_marts(wh, publish_indicator_staging(wh, t.lookup("name_rules")))
    return reports.page_completion(wh.raw("indicator_page_headers"))


def page_completion_report(landed: DataFrame) -> DataFrame:
    """Per request of the landed pages: pages announced by its latest good page, pages landed good, pages missing."""
    return reports.page_completion(reports.indicator_page_headers(landed))


def indicator_country_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries with a current value per indicator and year."""
    return series.indicator_country_coverage(_current(TableFolder(spark, source_dir)))


def fx_indicator_lagged_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of the yearly rate with each indicator one year earlier, per country."""
    t = TableFolder(spark, source_dir)
    return series.fx_indicator_lagged_correlation(_rates(t), _current(t))
