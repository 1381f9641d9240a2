"""Time-series operators over the staged facts.

Period-over-period values use a window partitioned by the series key and a
range frame of exactly one period back, so a gap yields NULL instead of the
value of an older period.  Series keys hold one row per period, so no
window partition grows with the raw row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxmart.functions.parsing import exact_date, latest_first, parse_int_text, parse_local_timestamp
from fxmart.operators.marts import fct_usd_avg

CURRENT_COLUMNS = ["country_code", "indicator_code", "year", "country_name", "indicator_name", "value", "date_retrieved"]


def counted_observations(raw: DataFrame) -> DataFrame:
    """Raw indicator rows with a value, a non-empty country code, an indicator code and an integer year."""
    return raw.select(
        "country_code",
        "indicator_code",
        parse_int_text(F.col("year")).alias("year"),
        "country_name",
        "indicator_name",
        "value",
        "date_retrieved",
    ).where(
        F.col("value").isNotNull()
        & F.col("country_code").isNotNull()
        & (F.col("country_code") != "")
        & F.col("indicator_code").isNotNull()
        & F.col("year").isNotNull()
    )


def indicator_dedup_latest(raw: DataFrame) -> DataFrame:
    """One current observation per (country_code, indicator_code, integer year).

    The latest ``date_retrieved`` wins; ties go to the
    larger value, then the smaller country and indicator names.  The choice
    is a ``min_by`` aggregate, so it combines map-side.
    """
    rows = counted_observations(raw)
    order = F.struct(
        latest_first(parse_local_timestamp(F.col("date_retrieved"))),
        (-F.col("value")),
        F.col("country_name"),
        F.col("indicator_name"),
    )
    picked = rows.groupBy("country_code", "indicator_code", "year").agg(
        F.min_by(F.struct("country_name", "indicator_name", "value", "date_retrieved"), order).alias("_p")
    )
    return picked.select(
        "country_code", "indicator_code", "year",
        "_p.country_name", "_p.indicator_name", "_p.value", "_p.date_retrieved",
    )


def _previous(col: str, part: list[str], order_col: str) -> F.Column:
    w = Window.partitionBy(*part).orderBy(F.col(order_col)).rangeBetween(-1, -1)
    return F.first(F.col(col)).over(w)


def indicator_growth(current: DataFrame) -> DataFrame:
    """Growth of each current value over the same series' value for year - 1."""
    prev = _previous("value", ["country_code", "indicator_code"], "year")
    out = current.select("country_code", "indicator_code", "year", "value").withColumn("prev_value", prev)
    growth = F.when(
        F.col("prev_value").isNotNull() & (F.col("prev_value") != 0),
        F.lit(100.0) * (F.col("value") - F.col("prev_value")) / F.abs(F.col("prev_value")),
    )
    return out.withColumn("growth_pct", growth)


def indicator_latest_value(current: DataFrame) -> DataFrame:
    """Greatest year of each (country, indicator) series and its current value."""
    return current.groupBy("country_code", "indicator_code").agg(
        F.max("year").cast("int").alias("latest_year"), F.max_by("value", "year").alias("value")
    )


def indicator_year_pivot(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Country-year rows with a map from each active indicator to its current value.

    A group holds at most one entry per indicator, so the collected map is
    bounded by the catalog size.
    """
    active = catalog.where(F.col("active")).select("indicator_code")
    rows = current.join(active, "indicator_code", "left_semi")
    return rows.groupBy("country_code", "year").agg(
        F.map_from_entries(F.collect_list(F.struct("indicator_code", "value"))).alias("indicator_values")
    )


def yearly_rates(stg_fx: DataFrame) -> DataFrame:
    """fct_usd_avg rows with a country, a year and an average."""
    return fct_usd_avg(stg_fx).where(
        F.col("country_code").isNotNull() & F.col("year").isNotNull() & F.col("avg_usd_exchange_rate").isNotNull()
    )


def fx_indicator_panel(rates: DataFrame, current: DataFrame) -> DataFrame:
    """(country, year, indicator) rows joining the yearly rate with the current value."""
    j = rates.join(current.select("country_code", "year", "indicator_code", "value"), ["country_code", "year"])
    return j.select(
        "country_code", "year", "indicator_code", "avg_usd_exchange_rate", F.col("value").alias("indicator_value")
    )


def fx_indicator_correlation(rates: DataFrame, current: DataFrame) -> DataFrame:
    """Pearson correlation of yearly rate and indicator value per (country, indicator).

    Computed as population covariance over the product of population
    standard deviations; NULL for fewer than two years or a constant series.
    """
    panel = fx_indicator_panel(rates, current).select(
        "country_code", "indicator_code",
        F.col("avg_usd_exchange_rate").cast("double").alias("x"), F.col("indicator_value").alias("y"),
    )
    agg = panel.groupBy("country_code", "indicator_code").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.covar_pop("x", "y").alias("_cov"),
        F.stddev_pop("x").alias("_sx"),
        F.stddev_pop("y").alias("_sy"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("_varies"),
    )
    corr = F.when(
        F.col("_varies") & (F.col("_sx") > 0) & (F.col("_sy") > 0),
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("_cov") / (F.col("_sx") * F.col("_sy")))),
    )
    return agg.select("country_code", "indicator_code", F.col("n_years").cast("bigint"), corr.alias("correlation"))


def fx_rate_changes(stg_fx: DataFrame) -> DataFrame:
    """Month-over-month change of each currency's mean monthly rate."""
    monthly = (
        stg_fx.where(
            F.col("country_currency_code").isNotNull()
            & F.col("exchange_rate").isNotNull()
            & F.col("year").isNotNull()
            & F.col("month").isNotNull()
        )
        .groupBy("country_currency_code", "year", "month")
        .agg((F.sum("exchange_rate").cast("double") / F.count("exchange_rate")).alias("monthly_rate"))
        .withColumn("_idx", F.col("year") * 12 + F.col("month") - 1)
    )
    prev = _previous("monthly_rate", ["country_currency_code"], "_idx")
    out = monthly.withColumn("prev_rate", prev)
    change = F.when(
        F.col("prev_rate").isNotNull() & (F.col("prev_rate") != 0),
        F.lit(100.0) * (F.col("monthly_rate") - F.col("prev_rate")) / F.col("prev_rate"),
    )
    return out.select(
        "country_currency_code", "year", "month", "monthly_rate", "prev_rate", change.alias("change_pct")
    )


def fx_annual_change(rates: DataFrame) -> DataFrame:
    """Year-over-year change of each country's yearly average rate.

    The difference of the two rounded decimal averages is exact; only the
    final division is in floating point.
    """
    prev = _previous("avg_usd_exchange_rate", ["country_code"], "year")
    out = rates.select("country_code", "year", "avg_usd_exchange_rate").withColumn("prev_avg", prev)
    change = F.when(
        F.col("prev_avg").isNotNull() & (F.col("prev_avg") != 0),
        ((F.col("avg_usd_exchange_rate") - F.col("prev_avg")) * F.lit(100)).cast("double")
        / F.col("prev_avg").cast("double"),
    )
    return out.select(
        "country_code", "year", "avg_usd_exchange_rate",
        F.col("prev_avg").cast("decimal(10,3)").alias("prev_avg"), change.alias("change_pct"),
    )


MONTH_START_RE = r"\A\d{4}-\d{2}-01\z"


def month_start_rows(raw: DataFrame) -> DataFrame:
    """Distinct (currency, month date) of raw rows dated exactly YYYY-MM-01."""
    d = exact_date(F.col("date"))
    return (
        raw.where(F.col("date").rlike(MONTH_START_RE) & d.isNotNull())
        .select("country_currency_code", d.alias("month"))
        .distinct()
    )


def fx_missing_months(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Month starts between each lookup currency's first and last month with no row."""
    codes = lookup.select("country_currency_code")
    present = month_start_rows(raw).join(codes, "country_currency_code", "left_semi")
    span = present.groupBy("country_currency_code").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(
        "country_currency_code",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    missing = months.join(present, ["country_currency_code", "month"], "left_anti")
    return missing.select("country_currency_code", F.date_format("month", "yyyy-MM-dd").alias("date"))


def fx_rate_median_approx(stg_fx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median rate per (country_code, year); rank error at most n/accuracy."""
    return stg_fx.groupBy("country_code", "year").agg(
        F.percentile_approx("exchange_rate", 0.5, accuracy).cast("decimal(8,3)").alias("median_rate")
    )


def currency_count_approx(stg_fx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct currency codes per year (HyperLogLog++, relative error ``rsd``)."""
    return stg_fx.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.approx_count_distinct("country_currency_code", rsd).cast("bigint").alias("currencies")
    )


def fx_rate_volatility(changes: DataFrame) -> DataFrame:
    """Yearly volatility of each currency: sample std-dev of its month-over-month % changes.

    ``changes`` is the output of :func:`fx_rate_changes`.  ``n_changes``
    counts the months of the year with a change; volatility is NULL below two.
    """
    c = changes.where(F.col("change_pct").isNotNull())
    agg = c.groupBy("country_currency_code", "year").agg(
        F.count(F.lit(1)).alias("n_changes"), F.stddev_samp("change_pct").alias("_sd")
    )
    return agg.select(
        "country_currency_code", "year", "n_changes",
        F.when(F.col("n_changes") >= 2, F.col("_sd")).alias("volatility_pct"),
    )


def indicator_country_coverage(current: DataFrame) -> DataFrame:
    """Countries reporting a current value, per indicator and year."""
    return current.groupBy("indicator_code", "year").agg(F.count(F.lit(1)).alias("countries"))


def fx_indicator_lagged_correlation(rates: DataFrame, current: DataFrame, lag_years: int = 1) -> DataFrame:
    """Correlation of each yearly rate with the indicator value ``lag_years`` earlier.

    Pairs (country, year) of the rate with (country, year - lag) of the
    indicator; otherwise as :func:`fx_indicator_correlation`.
    """
    shifted = current.select(
        "country_code", "indicator_code", (F.col("year") + F.lit(lag_years)).alias("year"), "value"
    )
    return fx_indicator_correlation(rates, shifted)
