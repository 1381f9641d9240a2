"""Operational reports over the raw tables and the landed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxmart.functions.parsing import exact_date, month_start, parse_int_text
from fxmart.functions.payloads import (
    fx_payload_reason,
    indicator_contributes,
    indicator_data,
    indicator_payload_reason,
    parse_body,
)
from fxmart.operators.flatten import indicator_rows_flatten, usable_fx_payloads


def indicator_duplicate_report(raw: DataFrame) -> DataFrame:
    """(country, indicator, year text) groups loaded more than once."""
    return (
        raw.groupBy("country_code", "indicator_code", "year")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("value").alias("distinct_values"),
            F.countDistinct("date_retrieved").alias("loads"),
        )
        .where(F.col("copies") > 1)
    )


def country_coverage(dim_countries: DataFrame, indicator_raw: DataFrame) -> DataFrame:
    """Which country codes appear on the FX side, the indicator side, or both."""
    fx = dim_countries.where(F.col("country_code").isNotNull()).select("country_code").distinct()
    ind = (
        indicator_raw.where(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
        .select("country_code")
        .distinct()
    )
    j = fx.withColumn("_fx", F.lit(True)).join(ind.withColumn("_ind", F.lit(True)), "country_code", "full_outer")
    return j.select(
        "country_code",
        F.coalesce("_fx", F.lit(False)).alias("in_fx"),
        F.coalesce("_ind", F.lit(False)).alias("in_indicators"),
    )


def indicator_renames(raw: DataFrame) -> DataFrame:
    """Indicator codes loaded under two or more distinct names."""
    names = raw.where(F.col("indicator_code").isNotNull() & F.col("indicator_name").isNotNull())
    agg = names.groupBy("indicator_code").agg(F.array_sort(F.collect_set("indicator_name")).alias("names"))
    return agg.withColumn("n_names", F.size("names").cast("int")).where(F.col("n_names") >= 2)


def fx_refetched_months(payloads: DataFrame) -> DataFrame:
    """Payloads of run months fetched more than once, ranked by fetch time.

    Payloads are ranked within the hour of their fetch, and each hour starts
    after the month's earlier ones, so no task sorts a whole month.
    """
    p = payloads.select(
        "payload_id",
        "fetched_at",
        month_start(F.col("run_date")).alias("date"),
        F.date_trunc("hour", "fetched_at").alias("hour"),
    )
    month = Window.partitionBy("_date")
    hours = p.groupBy(F.col("date").alias("_date"), F.col("hour").alias("_hour")).agg(F.count(F.lit(1)).alias("n"))
    placed = hours.select(
        "_date",
        "_hour",
        (F.sum("n").over(month.orderBy("_hour")) - F.col("n")).alias("earlier"),
        F.sum("n").over(month).alias("fetches"),
    ).where(F.col("fetches") >= 2)
    joined = p.join(placed, F.col("date").eqNullSafe(F.col("_date")) & F.col("hour").eqNullSafe(F.col("_hour")))
    rank = F.row_number().over(Window.partitionBy("date", "hour").orderBy("fetched_at", "payload_id"))
    return joined.select(
        "payload_id", "date", (F.col("earlier") + rank).cast("int").alias("fetch_no"), F.col("fetches").cast("int")
    )


def fx_stale_names(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Raw rows whose country name is NULL or differs from the lookup's name."""
    lk = lookup.select(F.col("country_currency_code").alias("_ccy"), F.col("country_name").alias("lookup_name"))
    j = raw.join(lk, raw["country_currency_code"] == lk["_ccy"])
    stale = j.where(~F.col("country_name").eqNullSafe(F.col("lookup_name")))
    return stale.groupBy("country_currency_code", "country_name", "lookup_name").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def fx_freshness(raw: DataFrame) -> DataFrame:
    """Row count and latest valid date per exact currency code."""
    return raw.groupBy("country_currency_code").agg(
        F.count(F.lit(1)).alias("row_count"), F.max(exact_date(F.col("date"))).alias("last_date")
    )


def request_grid(lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every lookup country paired with every active indicator.

    The active indicator codes are one bounded array (a scalar subquery over
    the catalog), exploded against each country; no join is planned.
    """
    active = catalog.where(F.col("active")).agg(F.array_sort(F.collect_set("indicator_code"))).scalar()
    countries = lookup.select("country_code").distinct()
    return countries.select("country_code", F.explode(active).alias("indicator_code"))


def request_urls(payloads: DataFrame, lookup: DataFrame, catalog: DataFrame, fx_base: str, indicator_base: str) -> DataFrame:
    """API request URLs: one per FX run month, one per country-indicator request.

    No credential is stored; a fetcher adds it when it sends the request.
    """
    symbols = lookup.agg(F.array_join(F.array_sort(F.collect_set("country_currency_code")), ",")).scalar()
    months = payloads.select(month_start(F.col("run_date")).alias("request_key")).distinct()
    fx = months.select(
        F.lit("fx").alias("kind"),
        "request_key",
        F.concat(F.lit(fx_base + "/historical/"), F.col("request_key"), F.lit(".json?symbols="), symbols).alias("url"),
    )
    grid = request_grid(lookup, catalog)
    ind = grid.select(
        F.lit("indicator").alias("kind"),
        F.concat_ws("/", "country_code", "indicator_code").alias("request_key"),
        F.concat(
            F.lit(indicator_base + "/countries/"), F.col("country_code"), F.lit("/indicators/"),
            F.col("indicator_code"), F.lit("?format=json&per_page=100"),
        ).alias("url"),
    )
    return fx.unionByName(ind)


def indicator_request_coverage(grid: DataFrame, payloads: DataFrame) -> DataFrame:
    """Landed and usable page counts for every request of the grid."""
    v = parse_body("body")
    counts = payloads.groupBy(
        F.col("country_request").alias("country_code"), F.col("indicator_request").alias("indicator_code")
    ).agg(
        F.count(F.lit(1)).alias("pages_landed"),
        F.count_if(indicator_contributes(v)).alias("pages_usable"),
    )
    j = grid.join(counts, ["country_code", "indicator_code"], "left")
    return j.select(
        "country_code",
        "indicator_code",
        F.coalesce("pages_landed", F.lit(0)).cast("bigint").alias("pages_landed"),
        F.coalesce("pages_usable", F.lit(0)).cast("bigint").alias("pages_usable"),
        (F.coalesce("pages_usable", F.lit(0)) > 0).alias("has_rows"),
    )


def payload_quarantine_all(fx_payloads: DataFrame, indicator_payloads: DataFrame) -> DataFrame:
    """Every landed payload of both APIs with the first reason it is unusable (NULL if usable)."""
    fx = fx_payloads.select(
        F.lit("fx_payloads").alias("source_table"),
        "payload_id",
        fx_payload_reason(F.col("http_status"), parse_body("body")).alias("reason"),
    )
    ind = indicator_payloads.select(
        F.lit("indicator_payloads").alias("source_table"),
        "payload_id",
        indicator_payload_reason(F.col("http_status"), parse_body("body")).alias("reason"),
    )
    return fx.unionByName(ind)


def payload_quarantine(fx_payloads: DataFrame, indicator_payloads: DataFrame) -> DataFrame:
    """Every unusable landed payload of both APIs with the first reason that applies."""
    return payload_quarantine_all(fx_payloads, indicator_payloads).where(F.col("reason").isNotNull())


def indicator_payload_scan(payloads: DataFrame) -> DataFrame:
    """Every indicator page under the envelope schema, errors as a column."""
    v = parse_body("body")
    p = payloads.withColumn("_v", v)
    data = indicator_data(F.col("_v"))
    error = F.when(~indicator_contributes(F.col("_v")), indicator_payload_reason(F.col("http_status"), F.col("_v")))
    return p.select(
        "payload_id",
        "country_request",
        "indicator_request",
        "page",
        F.try_variant_get(F.col("_v"), "$[0].pages", "int").alias("pages"),
        F.try_variant_get(F.col("_v"), "$[0].total", "int").alias("total"),
        F.when(data.isNotNull(), F.size(data)).cast("int").alias("n_obs"),
        error.alias("error"),
    )


def payload_error_log(payloads: DataFrame) -> DataFrame:
    """Indicator pages that yield no observations, with reason and API message."""
    p = payloads.withColumn("_v", parse_body("body"))
    failed = p.where(~indicator_contributes(F.col("_v")))
    reason = indicator_payload_reason(F.col("http_status"), F.col("_v"))
    return failed.select(
        "payload_id",
        "country_request",
        "indicator_request",
        "http_status",
        F.coalesce(reason, F.lit("empty")).alias("reason"),
        F.try_variant_get(F.col("_v"), "$[0].message[0].value", "string").alias("message"),
    )


def _obs_keys(df: DataFrame, cc: str, ic: str, year: str) -> DataFrame:
    y = parse_int_text(F.col(year))
    return (
        df.where(F.col(cc).isNotNull() & (F.col(cc) != "") & F.col(ic).isNotNull() & y.isNotNull())
        .select(F.col(cc).alias("country_code"), F.col(ic).alias("indicator_code"), y.alias("year"))
        .distinct()
    )


def load_reconciliation(payloads: DataFrame, raw: DataFrame) -> DataFrame:
    """Per (country, indicator): years expected from the pages, loaded, missing, extra."""
    obs = indicator_rows_flatten(payloads).where(F.col("value").isNotNull())
    expected = _obs_keys(obs, "country_code", "indicator_code", "year").withColumn("_e", F.lit(True))
    loaded = _obs_keys(raw, "country_code", "indicator_code", "year").withColumn("_l", F.lit(True))
    j = expected.join(loaded, ["country_code", "indicator_code", "year"], "full_outer")
    e, l = F.col("_e").isNotNull(), F.col("_l").isNotNull()
    return j.groupBy("country_code", "indicator_code").agg(
        F.count_if(e).alias("expected"),
        F.count_if(l).alias("loaded"),
        F.count_if(e & ~l).alias("missing"),
        F.count_if(l & ~e).alias("extra"),
    )


REQUEST = ["country_request", "indicator_request", "per_page"]


def indicator_page_headers(payloads: DataFrame) -> DataFrame:
    """What each landed page tells of its request, without its observations.

    ``pages`` is the announced page count of a good page, one that carries
    observations, and NULL for others; ``usable`` tells whether a load can use
    the page.
    """
    v = F.col("_v")
    return payloads.withColumn("_v", parse_body("body")).select(
        "payload_id",
        *REQUEST,
        "page",
        "fetched_at",
        F.when(indicator_contributes(v), F.try_variant_get(v, "$[0].pages", "int")).alias("pages"),
        indicator_payload_reason(F.col("http_status"), v).isNull().alias("usable"),
    )


def missing_pages(headers: DataFrame) -> DataFrame:
    """Pages 1..pages of each request that no good page of ``headers`` holds."""
    good = headers.where(F.col("pages").isNotNull())
    latest = good.groupBy(*REQUEST).agg(F.max_by("pages", F.struct("fetched_at", "payload_id")).alias("pages"))
    expected = latest.where(F.col("pages") >= 1).select(
        *REQUEST, F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page")
    )
    landed = good.select(*REQUEST, "page").distinct()
    return expected.join(landed, [*REQUEST, "page"], "left_anti").select(*REQUEST, F.col("page").cast("int"))


def indicator_missing_pages(payloads: DataFrame) -> DataFrame:
    """Pages 1..pages of each request with no good landed payload."""
    return missing_pages(indicator_page_headers(payloads))


def page_completion(headers: DataFrame) -> DataFrame:
    """Per request: pages announced by its latest good page, pages landed good, pages missing."""
    announced = headers.where(F.col("pages").isNotNull()).groupBy(*REQUEST).agg(
        F.max_by("pages", F.struct("fetched_at", "payload_id")).alias("pages"),
        F.countDistinct("page").alias("pages_landed"),
    )
    missing = missing_pages(headers).groupBy(*REQUEST).agg(F.count(F.lit(1)).alias("pages_missing"))
    return announced.join(missing, REQUEST, "left").select(
        *REQUEST, "pages", "pages_landed", F.coalesce("pages_missing", F.lit(0)).alias("pages_missing")
    )


def currency_cross_rates(payloads: DataFrame) -> DataFrame:
    """Cross rates between all quoted currencies of each month's latest snapshot.

    The latest usable payload per run month is picked by a map-side
    ``max_by`` over (fetched_at, payload_id), so only ids are shuffled; its
    positive, finite rates are then paired inside the row (a second explode of the
    same map), so the pairs need no join.  Output per month is bounded by
    the square of the number of quoted currencies.
    """
    p = usable_fx_payloads(payloads).select(
        "payload_id", "fetched_at", month_start(F.col("run_date")).alias("date"), "_v"
    )
    chosen = (
        p.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id"))
    )
    latest = p.join(chosen, ["date", "payload_id"], "left_semi")
    rates = latest.select(
        "date",
        F.map_filter(
            F.transform_values(
                F.try_variant_get(F.col("_v"), "$.rates", "map<string,variant>"),
                lambda _k, x: F.try_variant_get(x, "$", "double"),
            ),
            lambda _k, r: (r > 0) & (r < float("inf")),
        ).alias("_q"),
    )
    base = rates.select("date", "_q", F.explode("_q").alias("base", "_rb"))
    pairs = base.select("date", "base", "_rb", F.explode("_q").alias("quote", "_rq")).where(
        F.col("base") != F.col("quote")
    )
    return pairs.select("date", "base", "quote", (F.col("_rq") / F.col("_rb")).alias("cross_rate"))


def fx_fetch_lag(payloads: DataFrame) -> DataFrame:
    """How late each run month's rates were fetched.

    Per run month: payloads landed, how many are usable, the first usable
    fetch time, and whole days from the month's start (UTC midnight) to it.
    """
    p = with_fx_month(payloads)
    agg = p.groupBy("date").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(F.col("reason").isNull()).alias("usable"),
        F.min(F.when(F.col("reason").isNull(), F.col("fetched_at"))).alias("first_usable_fetch"),
    )
    month_epoch = F.unix_date(F.to_date("date")).cast("bigint") * 86400
    lag = F.floor((F.unix_seconds("first_usable_fetch") - month_epoch) / 86400).cast("int")
    return agg.select("date", "payloads", "usable", "first_usable_fetch", lag.alias("lag_days"))


def with_fx_month(payloads: DataFrame) -> DataFrame:
    """Rates payloads with their run month (``date``) and unusable ``reason``."""
    v = parse_body("body")
    return payloads.select(
        "payload_id", "fetched_at", month_start(F.col("run_date")).alias("date"),
        fx_payload_reason(F.col("http_status"), v).alias("reason"),
    )
