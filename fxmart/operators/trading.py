"""Back-tests on the monthly USD rates, and what the macro-indicators have to do with them.

A month is numbered ``12 * year + month - 1``.  All tables here hold one row
per country and month, or per country, indicator and year, so windows over a
series are bounded by the calendar, whatever the number of raw rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxmart.functions.parsing import parse_local_timestamp
from fxmart.operators.series import counted_observations


def month_number(year: Column, month: Column) -> Column:
    return year * 12 + month - 1


def monthly_rates(stg_fx: DataFrame) -> DataFrame:
    """``total`` (exact) and number ``n`` of each country's staged rates in a calendar month."""
    known = [F.col(c).isNotNull() for c in ("country_code", "exchange_rate", "year", "month")]
    rows = stg_fx.where(known[0] & known[1] & known[2] & known[3])
    return rows.groupBy("country_code", month_number(F.col("year"), F.col("month")).alias("at")).agg(
        F.sum("exchange_rate").alias("total"), F.count("*").alias("n")
    )


def before(col: str, months: int) -> Column:
    """The country's value of exactly so many calendar months earlier."""
    return F.first(col).over(Window.partitionBy("country_code").orderBy("at").rangeBetween(-months, -months))


def gain(total: str, n: str, total1: str, n1: str) -> Column:
    """Logarithmic gain of a currency since the month before; rates are units per dollar, so it gains when they fall."""
    return F.ln((F.col(total1).cast("double") / F.col(n1)) / (F.col(total).cast("double") / F.col(n)))


def strategy_returns(monthly: DataFrame) -> DataFrame:
    """Yearly return of following the trend of each country's currency, beside that of holding it.

    The position follows the change between the two months before; means are
    compared exactly, by cross-multiplying totals and counts.  A month counts
    when it and the two calendar months before it have a positive rate.
    """
    rates = monthly.where("total > 0").select(
        "country_code", "at", "total", "n", *(before(c, k).alias(f"{c}{k}") for k in (1, 2) for c in ("total", "n"))
    ).where("n1 is not null and n2 is not null")
    later, earlier = F.col("total1") * F.col("n2"), F.col("total2") * F.col("n1")
    position = F.when(later < earlier, 1).when(later > earlier, -1).otherwise(0)
    gained = gain("total", "n", "total1", "n1")
    # Adding zero turns a negative zero into a plain one.
    rounded = lambda x: F.round(F.sum(x), 9) + F.lit(0.0)
    return rates.groupBy("country_code", F.floor(F.col("at") / 12).cast("int").alias("year")).agg(
        F.count("*").alias("months"), rounded(gained).alias("hold_return"), rounded(gained * position).alias("strategy_return")
    )


def returns_by_indicator(returns: DataFrame, growth: DataFrame) -> DataFrame:
    """Mean yearly strategy return in the years in which an indicator rose, and in which it fell."""
    moves = growth.where("value <> prev_value").select("country_code", "year", "indicator_code", (F.col("value") > F.col("prev_value")).alias("rose"))
    pairs = moves.join(returns.select("country_code", "year", F.col("strategy_return").cast("decimal(28,9)").alias("r")), ["country_code", "year"])
    mean = lambda kept: F.round(F.avg(F.when(kept, F.col("r"))), 9).cast("double")
    return pairs.groupBy("indicator_code").agg(
        F.count_if("rose").alias("years_up"), F.count_if(~F.col("rose")).alias("years_down"),
        mean(F.col("rose")).alias("return_up"), mean(~F.col("rose")).alias("return_down"),
    )


def comovement(monthly: DataFrame) -> DataFrame:
    """Correlation of the monthly gains of every two countries over the months in which both have one.

    The gains of a month, one for each country, meet inside that month's row,
    so the raw rows are read once and a month gives at most the square of the
    number of countries.  Gains that differ by less than rounding errors count
    as constant, and then there is no correlation.
    """
    rates = monthly.where("total > 0").withColumn("total1", before("total", 1)).withColumn("n1", before("n", 1)).where("n1 is not null")
    months = rates.groupBy("at").agg(F.collect_list(F.struct("country_code", gain("total", "n", "total1", "n1").alias("gain"))).alias("all"))
    pairs = months.select("all", F.explode("all").alias("a")).select(
        "a", F.explode(F.filter("all", lambda b: b["country_code"] > F.col("a.country_code"))).alias("b")
    )
    varies = [F.max(f"{side}.gain") - F.min(f"{side}.gain") > 1e-12 for side in "ab"]
    correlation = F.covar_pop("a.gain", "b.gain") / (F.stddev_pop("a.gain") * F.stddev_pop("b.gain"))
    return pairs.groupBy(F.col("a.country_code").alias("country_a"), F.col("b.country_code").alias("country_b")).agg(
        F.count("*").alias("n_months"),
        F.when((F.count("*") >= 3) & varies[0] & varies[1], correlation).alias("correlation"),
    )


def returns_on_signals(returns: DataFrame, growth: DataFrame, delay: int = 2) -> DataFrame:
    """Yearly return of buying the currencies where an indicator grew more than in the median country, and selling the others.

    The growth is that of ``delay`` years before, which is known when the year
    begins.  It is rounded, so that the unit of an indicator makes no
    difference.  A country at the median is left out.  Windows hold one row
    per country.
    """
    signals = growth.where("growth_pct is not null").select("country_code", "indicator_code", F.col("year").alias("grown"), F.round("growth_pct", 6).alias("signal"))
    held = returns.select("country_code", "year", (F.col("year") - delay).alias("grown"), F.col("hold_return").cast("decimal(18,9)").alias("r"))
    group = ["indicator_code", "year"]
    ranked = held.join(signals, ["country_code", "grown"]).withColumn("middle", F.median("signal").over(Window.partitionBy(*group)))
    above, below = F.col("signal") > F.col("middle"), F.col("signal") < F.col("middle")
    total = lambda side: F.sum(F.when(side, F.col("r"))).cast("decimal(20,9)")
    sums = ranked.groupBy(*group).agg(F.count_if(above).alias("bought"), F.count_if(below).alias("sold"), total(above).alias("up"), total(below).alias("down"))
    # One exact fraction, so that the result is rounded once.
    n = {side: F.col(side).cast("decimal(5,0)") for side in ("bought", "sold")}
    difference = (F.col("up") * n["sold"] - F.col("down") * n["bought"]).cast("decimal(26,9)") / (n["bought"] * n["sold"]).cast("decimal(10,0)")
    return sums.where("bought > 0 and sold > 0").select(*group, "bought", "sold", F.round(difference, 9).cast("double").alias("strategy_return"))


def indicators_as_of(monthly: DataFrame, indicator_raw: DataFrame) -> DataFrame:
    """Each country's monthly rate with the indicator values that were known when the month began.

    An observation is known from the month after its retrieval on.  The best
    one known (of the greatest year, then retrieved last, then the largest
    value) changes in few months; between two changes it holds for a span of
    months.  Spans meet the rates by country, and each takes only its own
    months out of that country's list, so no row meets rows it does not match.
    """
    series = ["country_code", "indicator_code"]
    ts = parse_local_timestamp(F.col("date_retrieved"))
    rows = counted_observations(indicator_raw).withColumn("ts", ts).where("ts is not null")
    # One month later than the month of the retrieval.
    best = rows.groupBy(*series, (month_number(F.year("ts"), F.month("ts")) + 1).alias("since")).agg(F.max(F.struct("year", "ts", "value")).alias("seen"))
    in_order = Window.partitionBy(*series).orderBy("since")
    spans = best.select(
        *series, "since", F.lead("since").over(in_order).alias("until"),
        F.max("seen").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("seen"),
    )
    rate = (F.col("total").cast("double") / F.col("n")).alias("rate")
    months = monthly.groupBy("country_code").agg(F.collect_list(F.struct("at", rate)).alias("months"))
    inside = F.filter("months", lambda m: (m["at"] >= F.col("since")) & (F.col("until").isNull() | (m["at"] < F.col("until"))))
    joined = spans.join(months, "country_code").select(*series, "seen", F.explode(inside).alias("m"))
    first_day = F.make_date(F.floor(F.col("m.at") / 12).cast("int"), (F.col("m.at") % 12 + 1).cast("int"), F.lit(1))
    return joined.select(
        "country_code", F.date_format(first_day, "yyyy-MM-dd").alias("date"), "indicator_code",
        F.col("m.rate").alias("monthly_rate"), F.col("seen.year").alias("indicator_year"), F.col("seen.value").alias("indicator_value"),
    )


def change_drivers(changes: DataFrame, growth: DataFrame, catalog: DataFrame) -> DataFrame:
    """Least-squares fit of the yearly rate change on the growth of all active indicators at once.

    All series are scaled to mean 0 and standard deviation 1, so the fit
    follows from their correlations alone.  Spark computes these over all
    country-years; only that matrix, as wide as the catalog, is solved on the
    driver.  Coefficients are null if a series is constant or the
    observations do not determine them.
    """
    active = [r["indicator_code"] for r in catalog.where("active").select("indicator_code").collect()]
    result = "indicator_code string, n_obs bigint, coefficient double"
    if not active:
        return changes.sparkSession.createDataFrame([], result)
    inputs = growth.where(F.col("growth_pct").isNotNull()).join(catalog.where("active").select("indicator_code"), "indicator_code")
    wide = inputs.groupBy("country_code", "year").agg(F.map_from_entries(F.collect_list(F.struct("indicator_code", "growth_pct"))).alias("g"))
    observed = changes.where(F.col("change_pct").isNotNull()).join(wide.where(F.size("g") == len(active)), ["country_code", "year"])
    values = F.array("change_pct", *(F.col("g")[code] for code in active))
    pairs = observed.select(values.alias("v")).select("v", F.posexplode("v").alias("i", "x")).select("i", "x", F.posexplode("v").alias("j", "y")).where("i <= j")
    found = pairs.groupBy("i", "j").agg(
        F.count("*").alias("n"), F.covar_pop("x", "y").alias("cov"), F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"),
        (F.min("x") < F.max("x")).alias("varies"),
    ).collect()
    n = found[0]["n"] if found else 0
    fit = [None] * len(active)
    if n > len(active) and all(r["varies"] and r["sx"] > 0 for r in found):
        matrix = np.eye(len(active) + 1)
        for r in found:
            matrix[r["i"], r["j"]] = matrix[r["j"], r["i"]] = 1.0 if r["i"] == r["j"] else r["cov"] / (r["sx"] * r["sy"])
        if np.linalg.eigvalsh(matrix[1:, 1:]).min() > 1e-10:
            fit = np.linalg.solve(matrix[1:, 1:], matrix[1:, 0]).tolist()
    return changes.sparkSession.createDataFrame([(code, n, b) for code, b in zip(active, fit, strict=True)], result)
