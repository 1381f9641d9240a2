"""FX jobs and reports: from landed rate documents and the raw table to marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.functions import parsing
from fxmart.operators import flatten, history, marts, merge, reports, series, staging
from fxmart.plans.warehouse import Warehouse
from fxmart.schemas import RAW_FX_COLUMNS, RAW_FX_SCHEMA
from fxmart.sources import transfer_csv
from fxmart.sources.tables import TableFolder
from fxmart.sources.tables import raw_table_scan as scan_raw_table


def _stg(t: TableFolder) -> DataFrame:
    return staging.stg_exchange_rate(t.read("exchange_rate_raw"), t.lookup("currency_lookup"))


# staging, lookups and scalar functions -------------------------------------------------------

def stg_exchange_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged exchange-rate rows (every raw row, typed)."""
    return _stg(TableFolder(spark, source_dir))


def currency_country_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw row's currency code with its lookup country code."""
    t = TableFolder(spark, source_dir)
    raw = t.read("exchange_rate_raw").select("country_currency_code")
    return staging.currency_country_code(raw, t.lookup("currency_lookup"))


def currency_name_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incoming batch rows with the lookup name of their currency."""
    t = TableFolder(spark, source_dir)
    rows = t.read("fx_batch_rows").select("batch_id", "country_currency_code")
    return staging.currency_name_lookup(rows, t.lookup("currency_lookup"))


def rate_to_decimal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct rate text with its decimal(8,3) reading."""
    raw = TableFolder(spark, source_dir).read("exchange_rate_raw")
    texts = raw.select(F.col("usd_exchange_rate").alias("rate_text")).where(F.col("rate_text").isNotNull()).distinct()
    return texts.select("rate_text", parsing.rate_to_decimal(F.col("rate_text")).alias("rate"))


def date_parts_of_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct date text with its year, month and day (NULL unless exact)."""
    raw = TableFolder(spark, source_dir).read("exchange_rate_raw")
    texts = raw.select(F.col("date").alias("date_text")).where(F.col("date_text").isNotNull()).distinct()
    y, m, d = parsing.date_parts(F.col("date_text"))
    return texts.select("date_text", y.alias("year"), m.alias("month"), d.alias("day"))


def raw_table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw exchange-rate table under its declared schema."""
    return scan_raw_table(spark, TableFolder(spark, source_dir).path("exchange_rate_raw"))


# payload reading -----------------------------------------------------------------------------

def month_start_of_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rates payload's run date floored to its month start."""
    p = TableFolder(spark, source_dir).read("fx_payloads")
    return p.select("payload_id", "run_date", parsing.month_start(F.col("run_date")).alias("date"))


def fx_payload_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable rates documents parsed under their declared schema."""
    return flatten.fx_payload_scan(TableFolder(spark, source_dir).read("fx_payloads"))


def provenance_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source label and epoch text of every usable rates document."""
    return flatten.provenance_columns(TableFolder(spark, source_dir).read("fx_payloads"))


def fx_rates_explode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw exchange-rate rows exploded from every usable rates document."""
    t = TableFolder(spark, source_dir)
    return flatten.fx_rates_explode(t.read("fx_payloads"), t.lookup("currency_lookup"))


# marts ---------------------------------------------------------------------------------------

def fct_usd_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly average USD rate per country from the staged raw table."""
    return marts.fct_usd_avg(_stg(TableFolder(spark, source_dir)))


def dim_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country dimension of the FX side."""
    return marts.dim_countries(_stg(TableFolder(spark, source_dir)))


# analytics -----------------------------------------------------------------------------------

def fx_rate_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change of each currency's rate."""
    return series.fx_rate_changes(_stg(TableFolder(spark, source_dir)))


def fx_annual_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change of each country's yearly average rate."""
    return series.fx_annual_change(series.yearly_rates(_stg(TableFolder(spark, source_dir))))


def fx_missing_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps in each lookup currency's monthly series."""
    t = TableFolder(spark, source_dir)
    return series.fx_missing_months(t.read("exchange_rate_raw"), t.lookup("currency_lookup"))


def fx_rate_median_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median staged rate per country and year."""
    return series.fx_rate_median_approx(_stg(TableFolder(spark, source_dir)))


def currency_count_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct currency codes quoted per year."""
    return series.currency_count_approx(_stg(TableFolder(spark, source_dir)))


def currency_cross_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross rates within each month's latest rates snapshot."""
    return reports.currency_cross_rates(TableFolder(spark, source_dir).read("fx_payloads"))


# reports -------------------------------------------------------------------------------------

def fx_refetched_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run months fetched more than once, each fetch ranked."""
    return reports.fx_refetched_months(TableFolder(spark, source_dir).read("fx_payloads"))


def fx_stale_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose country name drifted from the lookup."""
    t = TableFolder(spark, source_dir)
    return reports.fx_stale_names(t.read("exchange_rate_raw"), t.lookup("currency_lookup"))


def fx_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest valid date and row count per currency code."""
    return reports.fx_freshness(TableFolder(spark, source_dir).read("exchange_rate_raw"))


# loads ---------------------------------------------------------------------------------------

def append_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append every incoming batch row to the raw table, no deduplication."""
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    create_fx_raw(wh, seed=t.read("exchange_rate_raw"))
    wh.append("exchange_rate", t.read("fx_batch_rows"))
    return fx_raw(wh)


# The raw FX table is partitioned by the year of its date text (``none`` when
# the text does not start with four digits).  Rows with equal dates share a
# partition, so a merge on (currency, date) reads and rewrites only the years
# its batches hold.
FX_PARTITION = ("date_year", "CASE WHEN date RLIKE '^[0-9]{4}' THEN left(date, 4) ELSE 'none' END")


def create_fx_raw(wh: Warehouse, seed: DataFrame | None = None) -> DataFrame:
    """The warehouse's raw exchange-rate table, year-partitioned, optionally seeded."""
    return wh.create_raw("exchange_rate", RAW_FX_SCHEMA, seed=seed, partition=FX_PARTITION)


def current_fx_raw(wh: Warehouse, t: TableFolder) -> DataFrame:
    """The warehouse's raw exchange-rate table, or the landed one that it would start from."""
    return fx_raw(wh) if wh.has_raw("exchange_rate") else t.read("exchange_rate_raw").select(*RAW_FX_COLUMNS)


def fx_raw(wh: Warehouse) -> DataFrame:
    """The current raw exchange-rate table in its declared columns."""
    return wh.raw("exchange_rate").select(*RAW_FX_COLUMNS)


def upsert_into_fx_raw(wh: Warehouse, batches: DataFrame, initial: DataFrame | None = None, **merge_args) -> DataFrame:
    """Merge ordered batches into the year partitions of the raw table they touch.

    The batch rows are written once; their distinct years (bounded by the
    calendar) select the target partitions, so the scan is pruned to them,
    and only those partitions get a new version.  When the warehouse has no
    raw table yet, ``initial`` (the landed raw table) is the target and the
    merge result becomes the table's first version in a single write.
    Returns the rejected batch ids.
    """
    if initial is not None and not wh.has_raw("exchange_rate"):
        staged = wh.materialize(batches, "batch_rows")
        merged, rejected = merge.keyed_upsert(
            initial.select(*RAW_FX_COLUMNS), staged, stage=wh.materialize, **merge_args
        )
        create_fx_raw(wh, seed=merged)
        return rejected
    year, year_value = FX_PARTITION
    staged = wh.materialize(batches.withColumn(year, F.expr(year_value)), "batch_rows")
    years = [r[0] for r in staged.select(year).distinct().collect()]
    if not years:
        return staged.select(merge_args.get("batch_col", "batch_id")).where(F.lit(False))
    target = wh.raw("exchange_rate").where(F.col(year).isin(years)).select(*RAW_FX_COLUMNS)
    merged, rejected = merge.keyed_upsert(target, staged.drop(year), stage=wh.materialize, **merge_args)
    wh.replace_partitions("exchange_rate", merged)
    return rejected


def keyed_upsert(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the incoming batches into the raw table on (currency, date).

    Batches that repeat a key are quarantined whole; the touched year
    partitions of the raw table are written as a new table version.
    """
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    rejected = upsert_into_fx_raw(wh, t.read("fx_batch_rows"), initial=t.read("exchange_rate_raw"))
    wh.append_new("raw", "fx_batch_quarantine", rejected.select("batch_id", F.lit("repeated_key").alias("reason")), ["batch_id"])
    return fx_raw(wh)


def fx_batch_restatement(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the incoming batches, bring the yearly-average mart up to date and return the averages that changed.

    Sums of rates are taken once for each partition of the raw table.  After
    the merge only the partitions that the batches touch are summed again, and
    the averages follow from the sums.
    """
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    lookup = t.lookup("currency_lookup")
    part, value = FX_PARTITION

    def sums(raw: DataFrame) -> DataFrame:
        stg = staging.stg_exchange_rate(raw.withColumn(part, F.expr(value)), lookup, keep=(part,))
        return marts.exact_sums(stg, [part, "country_code", "year"], "exchange_rate")

    earlier = wh.materialize(sums(current_fx_raw(wh, t)), "rate_sums")
    keyed_upsert(spark, source_dir, wh)
    touched = F.col(part).isin([r[0] for r in t.read("fx_batch_rows").select(F.expr(value)).distinct().collect()])
    later = earlier.where(~touched).unionByName(sums(wh.raw("exchange_rate").where(touched)))
    averages = wh.materialize(marts.compared_means(earlier, later, ["country_code", "year"]), "averages")
    wh.overwrite_mart("fct_usd_avg", averages.select("country_code", F.col("new_avg").alias("avg_usd_exchange_rate"), "year"))
    return averages.where("is_new or not (old_avg <=> new_avg)")


def _payload_batches(t: TableFolder) -> DataFrame:
    return flatten.fx_rates_explode(
        t.read("fx_payloads"), t.lookup("currency_lookup"), keep=("payload_id", "fetched_at")
    )


# Rates documents apply in fetch order.  A document cannot repeat a key: its
# rates keys are unique (a duplicate key makes the body malformed) and all its
# rows carry the document's month, so no document needs rejecting.
PAYLOAD_ORDER = dict(order_cols=("fetched_at", "payload_id"), batch_col="payload_id", reject_repeated_keys=False)


def upsert_payloads(target: DataFrame, batches: DataFrame, wh: Warehouse) -> DataFrame:
    """Merge exploded payload rows into ``target`` in (fetched_at, payload_id) order."""
    merged, _ = merge.keyed_upsert(target, wh.materialize(batches, "payload_rows"), stage=wh.materialize, **PAYLOAD_ORDER)
    return merged


def publish_fx_staging(wh: Warehouse, lookup: DataFrame) -> DataFrame:
    """(Re)publish the FX staging view over the warehouse's raw exchange-rate table."""
    lk = wh.register_lookup("currency_lookup", lookup)
    raw = f"(SELECT {', '.join(RAW_FX_COLUMNS)} FROM {wh.table_name('raw', 'exchange_rate')})"
    sql = staging.stg_exchange_rate_sql(raw, lk)
    return wh.publish_view("stg_exchange_rate", sql)


def publish_fx_marts(wh: Warehouse, stg: DataFrame) -> None:
    """Rebuild both FX marts from the staged rows."""
    wh.overwrite_mart("fct_usd_avg", marts.fct_usd_avg(stg))
    wh.overwrite_mart("dim_countries", marts.dim_countries(stg))


def fx_monthly_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The monthly FX job.

    Unusable payloads are quarantined with their reason; the rows of every
    usable payload are merged into the raw table in fetch order and written
    as a new version; the staging view is republished and the yearly-average
    and country marts are rebuilt.  Returns the yearly-average mart.
    """
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    return load_fx_payloads(
        wh, t.read("exchange_rate_raw"), t.read("fx_payloads"), t.lookup("currency_lookup")
    )


def load_fx_payloads(wh: Warehouse, target: DataFrame, payloads: DataFrame, lookup: DataFrame) -> DataFrame:
    """Quarantine unusable payloads, upsert the rest and rebuild the FX marts.

    ``target`` is the landed raw table the warehouse's raw table starts from.
    """
    parsed = flatten.with_fx_parse(payloads)
    wh.append_new("raw", "fx_payload_quarantine", parsed.where(F.col("reason").isNotNull()).select("payload_id", "reason"), ["payload_id"])
    batches = flatten.fx_rates_explode(payloads, lookup, keep=("payload_id", "fetched_at"))
    upsert_into_fx_raw(wh, batches, initial=target, **PAYLOAD_ORDER)
    publish_fx_marts(wh, publish_fx_staging(wh, lookup))
    return wh.mart("fct_usd_avg")


def fx_marts_refresh(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild only the FX marts from the current raw table; returns the country dimension."""
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    publish_fx_marts(wh, staging.stg_exchange_rate(current_fx_raw(wh, t), t.lookup("currency_lookup")))
    return wh.mart("dim_countries")


def fx_month_backfill(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Find (currency, month) pairs missing from the raw table and load those payloads supply.

    The span is the raw table's first to last month start.  A missing pair
    is available when a usable payload of that month has an entry for the
    currency; available pairs are upserted from the latest such payload.
    Returns every missing pair with its availability.
    """
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    raw = current_fx_raw(wh, t)
    lookup = t.lookup("currency_lookup")
    present = series.month_start_rows(raw)
    span = present.agg(F.struct(F.min("month").alias("lo"), F.max("month").alias("hi"))).scalar()
    pairs = lookup.select(
        "country_currency_code",
        F.explode(F.sequence(span.getField("lo"), span.getField("hi"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    missing = pairs.join(present, ["country_currency_code", "month"], "left_anti").select(
        "country_currency_code", F.date_format("month", "yyyy-MM-dd").alias("date")
    )
    supplied = _payload_batches(t)
    offered = supplied.select("country_currency_code", "date").distinct().withColumn("available", F.lit(True))
    listed = wh.materialize(
        missing.join(offered, ["country_currency_code", "date"], "left").select(
            "country_currency_code", "date", F.coalesce("available", F.lit(False)).alias("available")
        ),
        "missing_months",
    )
    fill = supplied.join(listed.where("available").select("country_currency_code", "date"), ["country_currency_code", "date"], "left_semi")
    upsert_into_fx_raw(wh, fill, initial=raw, **PAYLOAD_ORDER)
    return listed


def csv_export(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the raw table as gzipped transfer CSV and read it back."""
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    path = wh.scratch_path("export_exchange_rate")
    transfer_csv.csv_export(t.read("exchange_rate_raw"), path, RAW_FX_COLUMNS)
    return transfer_csv.csv_read(spark, path, RAW_FX_SCHEMA)


def fx_stream_upsert(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Run the FX upsert stream over the landed payload files until caught up.

    The table starts empty; a later run with the same checkpoint resumes
    where this one stopped.
    """
    from fxmart.streaming.loads import fx_stream_table, start_fx_stream_upsert

    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    table_path = f"{wh.root}/raw/exchange_rate_stream"
    query = start_fx_stream_upsert(
        spark, t.root, t.lookup("currency_lookup"), table_path, f"{wh.root}/stream/fx", f"{wh.root}/checkpoints/fx"
    )
    query.awaitTermination()
    return fx_stream_table(spark, table_path)


def fx_rate_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly volatility of each currency's month-over-month rate changes."""
    return series.fx_rate_volatility(series.fx_rate_changes(_stg(TableFolder(spark, source_dir))))


def fx_fetch_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run month: payloads landed, usable ones, and the days to the first usable fetch."""
    return reports.fx_fetch_lag(TableFolder(spark, source_dir).read("fx_payloads"))


def fx_rate_history(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every version of each monthly rate in the landed documents, kept in the snapshots layer."""
    return load_rate_history(warehouse or Warehouse(spark), TableFolder(spark, source_dir).read("fx_payloads"))


def load_rate_history(wh: Warehouse, payloads: DataFrame) -> DataFrame:
    """Add rates documents to the history of the rates, in any order and any number of times.

    A document that arrives late can split a version in two.  So the layer
    also keeps what every fetch said, and the versions of the years that the
    documents touch are found anew from that.  A rerun gives the same rows.
    """
    tables = {"rate_fetches": history.one_per_fetch, "exchange_rate_history": history.rate_versions}
    fresh = wh.materialize(history.fetched_rates(payloads), "fetched_rates")
    empty = fresh.limit(0)
    for table, step in tables.items():
        empty = step(empty)
        if not wh.has("snapshots", table):
            wh.create_table("snapshots", table, empty, FX_PARTITION)
    year, value = FX_PARTITION
    years = [r[0] for r in fresh.select(F.expr(value).alias(year)).distinct().collect()]
    known = wh.table("snapshots", "rate_fetches").where(F.col(year).isin(years)).select(*fresh.columns)
    merged = wh.materialize(history.one_per_fetch(known.union(fresh)), "rate_fetches")
    wh.replace_partitions("rate_fetches", merged, "snapshots")
    wh.replace_partitions("exchange_rate_history", history.rate_versions(merged), "snapshots")
    return wh.table("snapshots", "exchange_rate_history").drop(year)
