"""Access to landed JSON documents through Spark's VARIANT type.

A body is parsed once with ``try_parse_json``; invalid JSON (truncated
documents, HTML error pages, text after the value) becomes NULL instead of
failing the job.
Paths are then read with ``try_variant_get``, which yields NULL for a path
that is absent or of another shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_body(c: Column | str = "body") -> Column:
    """The body as VARIANT, NULL when it is not valid JSON.

    The parser ignores what follows the first value.  So the body is parsed as
    the first element of an array whose second one is the body's hash; other
    text around the value breaks the array or moves the hash.
    """
    body = F.col(c) if isinstance(c, str) else c
    mark = F.xxhash64(body)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(pair, "$[1]", "long") == mark, F.try_variant_get(pair, "$[0]", "variant"))


def fx_rates_variant(v: Column) -> Column:
    """The ``rates`` object of a rates document as map<string, variant>.

    NULL when the document is not an object or ``rates`` is absent, null or
    not an object.
    """
    return F.try_variant_get(v, "$.rates", "map<string,variant>")


def fx_payload_reason(status: Column, v: Column) -> Column:
    """Why a rates payload is unusable: 'status', 'malformed', 'no_rates' or NULL."""
    return (
        F.when(status.isNull() | (status != 200), F.lit("status"))
        .when(v.isNull(), F.lit("malformed"))
        .when(fx_rates_variant(v).isNull(), F.lit("no_rates"))
    )


def indicator_data(v: Column) -> Column:
    """Second element of an indicator envelope as array<variant>, else NULL."""
    return F.try_variant_get(v, "$[1]", "array<variant>")


def indicator_contributes(v: Column) -> Column:
    """True when the envelope's second element is a non-empty array.

    Only the first observation is read, whatever its value; JSON null counts.
    """
    return F.try_variant_get(v, "$[1][0]", "variant").isNotNull()


def indicator_payload_reason(status: Column, v: Column) -> Column:
    """Why an indicator page is unusable: 'status', 'malformed', 'empty' or NULL."""
    return (
        F.when(status.isNull() | (status != 200), F.lit("status"))
        .when(v.isNull(), F.lit("malformed"))
        .when(~indicator_contributes(v), F.lit("empty"))
    )


def variant_text(v: Column, path: str) -> Column:
    """A field as text, with empty text read as NULL."""
    return F.nullif(F.try_variant_get(v, path, "string"), F.lit(""))


def number_text(x: Column) -> Column:
    """A JSON value as plain decimal text: no exponent, no trailing zeros.

    Numbers and numeric strings that are plain already keep all their digits.
    Others, such as those with an exponent, are written out if 20 digits
    before and 18 after the point hold them, and else keep their JSON text, as
    do other values; JSON null stays NULL.
    """
    text = F.try_variant_get(x, "$", "string")
    d = F.try_variant_get(x, "$", "decimal(38,18)").cast("string")
    whole = d.cast("double") == F.try_variant_get(x, "$", "double")
    digits = F.when(text.rlike(r"\A-?(0|[1-9]\d*)(\.\d+)?\z"), text).when(whole, d)
    return F.coalesce(F.regexp_replace(F.regexp_replace(digits, r"(\.\d*?)0+$", "$1"), r"\.$", ""), text)
