"""Staging: type and clean the raw tables.

Both staged relations keep every raw row (no filter, no deduplication).
Unreadable values become NULL so that the data checks can count them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.functions.parsing import (
    INTEGER_RE,
    ISO_DATE_RE,
    NUMBER_RE,
    date_parts,
    parse_int_text,
    rate_to_decimal,
)
from fxmart.schemas import STG_FX_COLUMNS, STG_INDICATOR_COLUMNS


def currency_country_code(df: DataFrame, lookup: DataFrame, out: str = "country_code") -> DataFrame:
    """Attach the lookup's country code for the row's exact currency code.

    A left join: rows with an unknown, lower-case, padded or NULL code keep
    their place and get NULL.  ``lookup`` has unique currency codes.
    """
    codes = lookup.select(
        F.col("country_currency_code").alias("_lk_ccy"), F.col("country_code").alias(out)
    )
    return df.join(codes, df["country_currency_code"] == codes["_lk_ccy"], "left").drop("_lk_ccy")


def currency_name_lookup(df: DataFrame, lookup: DataFrame, out: str = "lookup_name") -> DataFrame:
    """Attach the lookup's country name for the row's exact currency code, else NULL."""
    names = lookup.select(
        F.col("country_currency_code").alias("_lk_ccy"), F.col("country_name").alias(out)
    )
    return df.join(names, df["country_currency_code"] == names["_lk_ccy"], "left").drop("_lk_ccy")


def stg_exchange_rate(raw: DataFrame, lookup: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged exchange rates: country code, 3-decimal rate and date parts.

    ``country_name``, ``country_currency_code`` and the text ``date`` pass
    through unchanged; provenance columns are dropped.  Columns named in
    ``keep`` (such as a batch id) are carried in front.
    """
    j = currency_country_code(raw, lookup)
    year, month, day = date_parts(F.col("date"))
    return j.select(
        *keep,
        F.col("country_code"),
        F.col("country_name"),
        F.col("country_currency_code"),
        rate_to_decimal(F.col("usd_exchange_rate")).alias("exchange_rate"),
        F.col("date"),
        year.alias("year"),
        month.alias("month"),
        day.alias("day"),
    ).select(*keep, *STG_FX_COLUMNS)


def canonical_name_map(names: DataFrame, rules: DataFrame, col: str = "country_name") -> DataFrame:
    """Map each distinct name to its canonical name by joining on its prefixes.

    Every prefix of a name (including the empty one) is an equi-join key into
    the rules; the longest matching prefix wins.  Names with no match map to
    themselves.
    """
    distinct = names.select(col).where(F.col(col).isNotNull()).distinct()
    prefixes = distinct.select(
        col, F.explode(F.sequence(F.lit(0), F.length(col))).alias("_n")
    ).select(col, F.expr(f"substring({col}, 1, _n)").alias("prefix"))
    matched = prefixes.join(rules.select("prefix", "canonical_name"), "prefix").groupBy(col).agg(
        F.max_by("canonical_name", F.length("prefix")).alias("canonical")
    )
    return distinct.join(matched, col, "left").select(
        col, F.coalesce(F.col("canonical"), F.col(col)).alias("canonical")
    )


def canonical_names(df: DataFrame, rules: DataFrame, col: str = "country_name", out: str = "canonical") -> DataFrame:
    """Add ``out``: the canonical name of ``col`` under the prefix rules.

    NULL stays NULL.
    """
    m = canonical_name_map(df, rules, col).select(
        F.col(col).alias("_cn_name"), F.col("canonical").alias(out)
    )
    return df.join(m, df[col] == m["_cn_name"], "left").drop("_cn_name")


def stg_worldbank(raw: DataFrame, name_rules: DataFrame) -> DataFrame:
    """Staged indicators: canonical country names, integer year, double value."""
    named = canonical_names(raw, name_rules, "country_name", "_canonical")
    return named.select(
        F.col("country_code"),
        F.col("_canonical").alias("country_name"),
        F.col("indicator_code"),
        F.col("indicator_name"),
        parse_int_text(F.col("year")).alias("year"),
        F.col("value").cast("double").alias("indicator_value"),
    ).select(*STG_INDICATOR_COLUMNS)


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_strip(col: str) -> str:
    return f"regexp_replace({col}, {sql_literal(r'\A\s+|\s+\z')}, '')"


def stg_exchange_rate_sql(raw: str, lookup: str) -> str:
    """Spark SQL of :func:`stg_exchange_rate` over catalog relations ``raw`` and ``lookup``.

    Used to publish the staging relation as a view: the view is re-resolved
    at every read, so it reflects appends and new versions of ``raw``.
    """
    rate = _sql_strip("r.usd_exchange_rate")
    return f"""
SELECT l.country_code, r.country_name, r.country_currency_code,
       CASE WHEN {rate} RLIKE {sql_literal(NUMBER_RE)} THEN try_cast({rate} AS DECIMAL(8,3)) END AS exchange_rate,
       r.date,
       CAST(year(r._d) AS INT) AS year, CAST(month(r._d) AS INT) AS month, CAST(day(r._d) AS INT) AS day
FROM (SELECT *, CASE WHEN date RLIKE {sql_literal(ISO_DATE_RE)} THEN try_to_date(date, 'yyyy-MM-dd') END AS _d
      FROM {raw}) r
LEFT JOIN {lookup} l ON r.country_currency_code = l.country_currency_code
"""


def stg_worldbank_sql(raw: str, rules: str) -> str:
    """Spark SQL of :func:`stg_worldbank` over catalog relations ``raw`` and ``rules``.

    The rules are joined on the prefixes of each distinct name when the view
    is read, so later changes of the rules show too.
    """
    year = _sql_strip("w.year")
    return f"""
WITH names AS (
    SELECT country_name, explode(transform(sequence(0, length(country_name)), n -> left(country_name, n))) AS prefix
    FROM (SELECT DISTINCT country_name FROM {raw} WHERE country_name IS NOT NULL)
),
m AS (
    SELECT n.country_name, max_by(r.canonical_name, length(r.prefix)) AS canonical
    FROM names n JOIN {rules} r ON n.prefix = r.prefix
    GROUP BY n.country_name
)
SELECT w.country_code, coalesce(m.canonical, w.country_name) AS country_name, w.indicator_code, w.indicator_name,
       CASE WHEN {year} RLIKE {sql_literal(INTEGER_RE)} THEN try_cast({year} AS INT) END AS year,
       CAST(w.value AS DOUBLE) AS indicator_value
FROM {raw} w LEFT JOIN m ON m.country_name = w.country_name
"""
