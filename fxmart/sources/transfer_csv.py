"""Transfer CSV files: header line, comma separated, quotes only where needed.

A field is quoted if it holds a comma, quote, line break or outer white
space; inner quotes are doubled and NULL is an empty field.  Landed file
contents held in a table column are tokenised in the JVM with two regular
expressions: one splits a content into records at LF or CRLF outside quotes,
the other splits a record into fields.  A line that cannot be read as fields
becomes a record without fields, so no text is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxmart.functions.parsing import NUMBER_RE, strip_outer

# A quoted field: doubled quotes inside; commas and line breaks literal.
_QUOTED = r'"(?:[^"]++|"")*+"'
# An unquoted field: starts without a quote; no comma or line end (a lone CR is text).
_UNQUOTED = r'(?!")(?:[^,\r\n]|\r(?!\n))*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
_FIELDS = f"{_FIELD}(?:,{_FIELD})*+"
# One record right after the one before, with its end (LF, CRLF or the end of the content), or else a whole line.
RECORD_RE = rf"\G(?:({_FIELDS}(?=\r?\n|\z)|[^\n]*+)(?:\r?\n|\z))"
# One field, matched after a leading comma (the record is prefixed by one).
FIELD_RE = f",({_QUOTED}|{_UNQUOTED})"

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def csv_line(columns: list[str]) -> Column:
    """The columns of a row as one CSV line."""
    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(text.rlike(r'[",\r\n]|\A\s|\s\z'), quoted).otherwise(text), F.lit(""))

    return F.array_join(F.array(*map(field, columns)), ",")


def csv_export(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write ``columns`` of ``df`` in that order as gzipped CSV files, each with a header line."""
    header = F.lit(",".join(columns))
    if df.isEmpty():
        lines = df.sparkSession.range(1).select(header.alias("value"))
    else:
        first_of_file = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)) == 0
        line = csv_line(columns)
        lines = df.select(F.when(first_of_file, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("value"))
    lines.write.mode("overwrite").options(compression="gzip", maxRecordsPerFile=0).text(path)


def csv_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read transfer CSV files (gzipped or not) under a declared schema, by position."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def unquote_field(f: Column) -> Column:
    """Field text without enclosing quotes, doubled quotes made single; empty is NULL."""
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f)), r'"\z', "")
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)
    return F.nullif(value, F.lit(""))


def csv_records(files: DataFrame, content: str = "content") -> DataFrame:
    """One row per data record of each file content, header skipped.

    Adds ``record_no`` (1 = first record after the header) and ``fields``
    (array<string>, NULL for empty fields).  Other input columns are kept.
    """
    recs = F.regexp_extract_all(F.col(content), F.lit(RECORD_RE), 1)
    trimmed = F.when(
        F.element_at(recs, -1) == "", F.slice(recs, 1, F.greatest(F.size(recs) - 1, F.lit(0)))
    ).otherwise(recs)
    keep = [c for c in files.columns if c != content]
    exploded = files.select(*keep, F.posexplode(trimmed).alias("_pos", "_rec")).where(F.col("_pos") > 0)
    well_formed = F.col("_rec").rlike(rf"\A{_FIELDS}\z")
    raw_fields = F.when(
        well_formed, F.regexp_extract_all(F.concat(F.lit(","), F.col("_rec")), F.lit(FIELD_RE), 1)
    ).otherwise(F.array().cast("array<string>"))
    return exploded.select(
        *keep,
        F.col("_pos").cast("int").alias("record_no"),
        F.transform(raw_fields, unquote_field).alias("fields"),
    )


def numeric_or_null(c: Column) -> Column:
    """True when the text is NULL or a number that reads as a double."""
    s = strip_outer(c)
    return c.isNull() | (s.rlike(NUMBER_RE) & s.try_cast("double").isNotNull())


def record_problem(target: Column, fields: Column) -> Column:
    """Why a transfer record cannot load into its target table, else NULL."""
    n = F.size(fields)
    return (
        F.when(target == "exchange_rate", F.when(n != 6, F.lit("field_count")))
        .when(
            target == "world_bank_raw",
            F.when(n != 7, F.lit("field_count")).when(~numeric_or_null(F.element_at(fields, 6)), F.lit("value")),
        )
        .otherwise(F.lit("unknown_target"))
    )


def records_as_table(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind record fields by position to a raw table's columns."""
    return records.select(
        *[
            F.element_at(F.col("fields"), i + 1).try_cast(f.dataType).alias(f.name)
            if not isinstance(f.dataType, T.StringType)
            else F.element_at(F.col("fields"), i + 1).alias(f.name)
            for i, f in enumerate(schema.fields)
        ]
    )
