"""Both jobs in one warehouse, and end to end from API requests to marts.

Requests are built from the lookups, fetched on the executors with an
injected ``fetch(url) -> (http_status, body)``, written once and added to the
payload tables of the warehouse.  A run loads only what it fetched itself,
from the written files, so a recomputed partition never fetches twice into the
result, and earlier runs are not loaded again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.functions.parsing import month_start
from fxmart.operators import reports
from fxmart.plans.fx import fx_monthly_load, load_fx_payloads
from fxmart.plans.indicators import indicator_yearly_load, run_timestamp
from fxmart.plans.warehouse import Warehouse
from fxmart.sources.api import Fetch, fetch_documents
from fxmart.sources.tables import TableFolder

FX_PAYLOAD_COLUMNS = ["payload_id", "run_date", "fetched_at", "http_status", "body"]
INDICATOR_PAYLOAD_COLUMNS = [
    "payload_id", "country_request", "indicator_request", "page", "per_page", "http_status", "fetched_at", "body",
]


def _payload_id() -> F.Column:
    return F.xxhash64("url", "fetched_at")


def fx_pipeline(
    spark: SparkSession,
    source_dir: str,
    run_dates: DataFrame,
    fetch: Fetch,
    base: str,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Fetch one rates document per run month and load it into the FX marts.

    ``run_dates`` has a ``run_date`` text column.  A failed request or an
    HTTP error fails the job before anything is loaded.  Returns the
    yearly-average mart.
    """
    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    lookup = t.lookup("currency_lookup")
    symbols = lookup.agg(F.array_join(F.array_sort(F.collect_set("country_currency_code")), ",")).scalar()
    requests = run_dates.select("run_date").withColumn("_month", month_start(F.col("run_date"))).select(
        "run_date",
        F.concat(F.lit(base + "/historical/"), F.col("_month"), F.lit(".json?symbols="), symbols).alias("url"),
    )
    fetched = fetch_documents(requests, fetch, fail_on_error=True)
    landed = wh.materialize(fetched.withColumn("payload_id", _payload_id()).select(*FX_PAYLOAD_COLUMNS), "fetched_documents")
    wh.append_new("raw", "fx_payloads", landed, ["payload_id"])
    return load_fx_payloads(wh, t.read("exchange_rate_raw"), landed, lookup)


def indicator_pipeline(
    spark: SparkSession,
    source_dir: str,
    fetch: Fetch,
    base: str,
    per_page: int = 100,
    pause_seconds: float = 1.0,
    tasks: int | None = None,
    date_retrieved: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Fetch the first page of every default (country, indicator) request and load it.

    A request that fails is kept as a landed row with its error and yields
    no observations; the other requests still load.  ``tasks`` and
    ``pause_seconds`` bound the request rate.  Returns the fact mart.
    """
    from fxmart.plans import indicators

    t = TableFolder(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    grid = reports.request_grid(t.lookup("currency_lookup"), t.lookup("indicator_catalog"))
    requests = grid.select(
        F.col("country_code").alias("country_request"),
        F.col("indicator_code").alias("indicator_request"),
        F.lit(1).alias("page"),
        F.lit(per_page).alias("per_page"),
    )
    requests = indicators.indicator_page_urls(requests, base)
    fetched = fetch_documents(requests, fetch, pause_seconds=pause_seconds, tasks=tasks)
    pages = fetched.withColumn("payload_id", _payload_id()).withColumn("body", F.coalesce("body", F.lit("")))
    landed = wh.materialize(pages.select(*INDICATOR_PAYLOAD_COLUMNS, "error"), "fetched_pages")
    wh.append_new("raw", "indicator_payloads", landed, ["payload_id"])
    wh.create_raw("world_bank_raw", indicators.RAW_INDICATOR_SCHEMA, seed=t.read("indicator_raw"))
    indicators.append_observations(wh, landed, date_retrieved or run_timestamp())
    indicators.publish_indicator_marts(wh, indicators.publish_indicator_staging(wh, t.lookup("name_rules")))
    return wh.mart("fct_worldbank")


RELATIONS = {
    "raw": ["exchange_rate", "world_bank_raw"],
    "staging": ["stg_exchange_rate", "stg_worldbank"],
    "marts": ["fct_usd_avg", "dim_countries", "fct_worldbank", "dim_indicators"],
}


def relation_counts(wh: Warehouse, count: str) -> DataFrame:
    """Row counts of the raw tables, staging views and marts, as they are now."""
    counts = (
        wh.table(layer, relation).agg(F.count("*").alias(count)).select(F.lit(layer).alias("layer"), F.lit(relation).alias("relation"), count)
        for layer, relations in RELATIONS.items() for relation in relations
    )
    return wh.materialize(reduce(DataFrame.union, counts), "relation_counts")


def warehouse_full_load(spark: SparkSession, source_dir: str, name: str | None = None) -> DataFrame:
    """Run both loads twice into one named warehouse, and count all relations after each run.

    Each run, and each count, opens the warehouse by its name in a session of
    its own.  The second run adds the landed observations once more and
    changes nothing else.
    """
    name = name or f"full_load_{uuid.uuid4().hex[:10]}"
    counts = []
    for count in ("rows_first", "rows_second"):
        session = spark.newSession()
        wh = Warehouse(session, name=name)
        fx_monthly_load(session, source_dir, warehouse=wh)
        indicator_yearly_load(session, source_dir, warehouse=wh)
        counts.append(relation_counts(Warehouse(spark, name=name), count))
    return counts[0].join(counts[1], ["layer", "relation"])
