"""Declarative data checks on the staged exchange-rate rows.

A check yields the offending rows; a suite counts every rule's failures in
one scan with one ``count_if`` per rule, then unpivots the counts.  NULL
passes every check except ``not_null``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxmart.functions.parsing import strftime_shape

# The staged columns every not-null check covers.
NOT_NULL_COLUMNS = [
    "country_code",
    "country_name",
    "country_currency_code",
    "exchange_rate",
    "date",
    "year",
    "month",
    "day",
]
# Columns whose values must come from the currency lookup.
ACCEPTED_COLUMNS = ["country_code", "country_name", "country_currency_code"]
# Inclusive bounds of the range checks; None is an open bound.
BOUNDS = {
    "exchange_rate": (0, None),
    "year": (1900, 2100),
    "month": (1, 12),
    "day": (1, 31),
}
CHECK_NAMES = ("not_null", "accepted_values", "between", "date_format")


@dataclass(frozen=True)
class Rule:
    """One declared check on a staged column."""

    rule_id: int
    check_name: str
    column_name: str
    accepted: tuple[str, ...] | None = None
    lo: float | None = None
    hi: float | None = None
    fmt: str | None = None


def not_null_violation(c: Column) -> Column:
    return c.isNull()


def accepted_violation(c: Column, accepted: Sequence[str] | None) -> Column:
    values = list(accepted or [])
    if not values:
        return c.isNotNull()
    return c.isNotNull() & ~c.cast("string").isin(values)


def between_violation(c: Column, lo: float | None, hi: float | None) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return c.isNotNull() & cond


def date_format_violation(c: Column, fmt: str) -> Column:
    return c.isNotNull() & ~c.cast("string").rlike(strftime_shape(fmt))


def rule_violation(rule: Rule, columns: Sequence[str]) -> Column:
    """The predicate that flags a row failing ``rule``.

    Raises ``ValueError`` for an unknown check, column or date format, so a
    bad rule set fails before any data is read.
    """
    if rule.column_name not in columns:
        raise ValueError(f"rule {rule.rule_id}: unknown column {rule.column_name!r}")
    c = F.col(rule.column_name)
    if rule.check_name == "not_null":
        return not_null_violation(c)
    if rule.check_name == "accepted_values":
        return accepted_violation(c, rule.accepted)
    if rule.check_name == "between":
        return between_violation(c, rule.lo, rule.hi)
    if rule.check_name == "date_format":
        return date_format_violation(c, rule.fmt or "")
    raise ValueError(f"rule {rule.rule_id}: unknown check {rule.check_name!r}")


def failed_rules(rules: Sequence[Rule], columns: Sequence[str]) -> Column:
    """The ``rule_id`` of every rule that a row fails, in ascending order."""
    ids = [F.when(rule_violation(r, columns), F.lit(r.rule_id)) for r in sorted(rules, key=lambda r: r.rule_id)]
    return F.array_compact(F.array(*ids)) if ids else F.array().cast("array<int>")


def repeated_keys(counted: DataFrame, mart: str, columns: Sequence[str]) -> DataFrame:
    """One row of a mart's ``unique`` check: how many keys without a null part are found on several rows.

    ``counted`` has ``n``, a number of the mart's rows, for each set of values.
    """
    known = counted.dropna(subset=list(columns)).groupBy(*columns).agg(F.sum("n").alias("n"))
    return _mart_check(known.agg(F.count_if(F.col("n") > 1).alias("failures")), mart, "unique", columns)


def missing_dimension_rows(counted: DataFrame, mart: str, column: str, dimension: DataFrame) -> DataFrame:
    """One row of a mart's ``relationship`` check: how many of its rows have a code that the dimension lacks."""
    codes = counted.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum("n").alias("n"))
    lost = codes.join(dimension.select(column).distinct(), column, "left_anti")
    return _mart_check(lost.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures")), mart, "relationship", [column])


def _mart_check(failures: DataFrame, mart: str, check: str, columns: Sequence[str]) -> DataFrame:
    return failures.select(F.lit(mart).alias("mart"), F.lit(check).alias("check_name"), F.lit(",".join(columns)).alias("column_names"), "failures")


def rules_from_table(rules: DataFrame) -> list[Rule]:
    """Read the declared check rules, a configuration table, for planning."""
    return [
        Rule(
            rule_id=int(r["rule_id"]),
            check_name=r["check_name"],
            column_name=r["column_name"],
            accepted=tuple(r["accepted"]) if r["accepted"] is not None else None,
            lo=r["lo"],
            hi=r["hi"],
            fmt=r["fmt"],
        )
        for r in rules.collect()
    ]


def failure_counts(df: DataFrame, rules: Sequence[Rule], group: Sequence[str] = ()) -> DataFrame:
    """Failures of every rule in one aggregate, unpivoted to (group..., rule_id, failures)."""
    preds = [rule_violation(r, df.columns) for r in rules]
    aggs = [F.count_if(p).alias(f"_r{i}") for i, p in enumerate(preds)]
    if not aggs:
        return df.sparkSession.createDataFrame([], "rule_id int, failures bigint")
    counted = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(r.rule_id).cast("int").alias("rule_id"), F.col(f"_r{i}").cast("bigint").alias("failures"))
            for i, r in enumerate(rules)
        ]
    )
    return counted.select(*group, F.inline(entries))


def with_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def staging_check_run(stg: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Each rule's failure count and status over the staged rows."""
    counts = failure_counts(stg, rules)
    meta = stg.sparkSession.createDataFrame(
        [(r.rule_id, r.check_name, r.column_name) for r in rules],
        "rule_id int, check_name string, column_name string",
    )
    return with_status(
        meta.join(counts, "rule_id").select("rule_id", "check_name", "column_name", "failures")
    )


def check_suite(stg_batches: DataFrame, rules: Sequence[Rule], batch_col: str = "batch_id") -> DataFrame:
    """Each rule's failure count and status per batch, for every batch."""
    counts = failure_counts(stg_batches, rules, group=[batch_col])
    return with_status(counts.select(batch_col, "rule_id", "failures"))


def check_not_null(stg: DataFrame, columns: Sequence[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """Rows with a NULL, counted per checked column."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures")) for c in columns])
    return stg.agg(*aggs).select(F.inline(entries))


def check_between(stg: DataFrame, bounds: dict[str, tuple[float | None, float | None]] = BOUNDS) -> DataFrame:
    """Rows outside inclusive bounds, counted per checked column."""
    names = list(bounds)
    aggs = [F.count_if(between_violation(F.col(c), *bounds[c])).alias(c) for c in names]
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures")) for c in names])
    return stg.agg(*aggs).select(F.inline(entries))


def check_accepted_values(stg: DataFrame, accepted: DataFrame, columns: Sequence[str] = ACCEPTED_COLUMNS) -> DataFrame:
    """Non-null values outside each column's accepted list, with their row counts.

    ``accepted`` has one column per checked column (the lookup table).  Both
    sides are unpivoted to (column_name, value); the anti join against the
    accepted pairs runs after a map-side count, so a hot value costs one row
    per task.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counted = (
        stg.select(F.inline(entries))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    allowed = accepted.select(F.inline(entries)).where(F.col("value").isNotNull()).distinct()
    return counted.join(allowed, ["column_name", "value"], "left_anti").select("column_name", "value", "n")


def check_date_format(stg: DataFrame, column: str = "date", fmt: str = "%Y-%m-%d") -> DataFrame:
    """Staged date texts whose shape does not match ``fmt``, repeats kept."""
    return stg.where(date_format_violation(F.col(column), fmt)).select(F.col(column).alias("date_column"))


def suspect_rates(stg_fx: DataFrame, factor: int = 2) -> DataFrame:
    """Rates more than ``factor`` times above or below the median of their currency and year.

    Rows are counted by date and rate first.  So the median, weighted by these
    counts, is that of all rows, while a hot currency's window holds only its
    distinct rates.  Years with a median of 0 or less are not judged.
    """
    group = ["country_currency_code", "year"]
    known = stg_fx.where("country_currency_code is not null and exchange_rate is not null and year is not null")
    counts = known.groupBy(*group, "date", "exchange_rate").agg(F.count("*").alias("row_count"))
    typical = F.percentile("exchange_rate", F.lit(0.5), F.col("row_count")).over(Window.partitionBy(*group)).cast("decimal(9,4)")
    rate, middle = F.col("exchange_rate"), F.col("typical_rate")
    return counts.withColumn("typical_rate", typical).where((middle > 0) & ((rate > middle * factor) | (rate * factor < middle))).select(
        "country_currency_code", "date", "exchange_rate", "typical_rate", "row_count"
    )
