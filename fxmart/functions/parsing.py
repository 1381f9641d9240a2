"""Text-to-value parsing as column expressions.

All parsers return NULL for text they cannot read, whatever the session's
ANSI setting, so that staging never fails a job and the data checks can
report the dirty rows instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or exponent decimal number with an optional sign.
NUMBER_RE = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# A base-10 integer with an optional sign.
INTEGER_RE = r"\A[+-]?\d+\z"
# Four digits, dash, two digits, dash, two digits; nothing before or after.
ISO_DATE_RE = r"\A\d{4}-\d{2}-\d{2}\z"
# A local timestamp yyyy-MM-ddTHH:mm:ss with optional fractional seconds.
LOCAL_TS_RE = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"

# The date formats a date-format check may declare, as strftime patterns.
SUPPORTED_DATE_FORMATS = ("%Y-%m-%d", "%Y/%m/%d", "%Y-%m-%d %H:%M:%S")
_STRFTIME_WIDTH = {"Y": 4, "m": 2, "d": 2, "H": 2, "M": 2, "S": 2}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"\A\s+|\s+\z", "")


def rate_to_decimal(c: Column | str, precision: int = 8, scale: int = 3) -> Column:
    """Rate text to ``decimal(precision, scale)``.

    The text, stripped of outer white space, must be a plain or exponent
    number.  It is rounded half away from zero; a value whose rounded
    magnitude does not fit the precision becomes NULL.
    """
    s = strip_outer(c)
    return F.when(s.rlike(NUMBER_RE), s.try_cast(f"decimal({precision},{scale})"))


def parse_int_text(c: Column | str) -> Column:
    """Integer text (outer white space ignored, optional sign) to int, else NULL."""
    s = strip_outer(c)
    return F.when(s.rlike(INTEGER_RE), s.try_cast("int"))


def exact_date(c: Column | str) -> Column:
    """Text written exactly as yyyy-MM-dd naming a real calendar date, else NULL."""
    s = _col(c)
    return F.when(s.rlike(ISO_DATE_RE), F.try_to_date(s, "yyyy-MM-dd"))


def date_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """(year, month, day) of :func:`exact_date`; all NULL when it is NULL."""
    d = exact_date(c)
    return (
        F.year(d).cast("int"),
        F.month(d).cast("int"),
        F.dayofmonth(d).cast("int"),
    )


def month_start(c: Column | str) -> Column:
    """First day of the month of a date text, as zero-padded YYYY-MM-01 text."""
    d = _col(c).try_cast("date")
    return F.date_format(F.trunc(d, "month"), "yyyy-MM-dd")


def parse_local_timestamp(c: Column | str) -> Column:
    """ISO local time text, with or without fractional seconds, as TIMESTAMP_NTZ."""
    s = strip_outer(c)
    norm = F.regexp_replace(s, " ", "T")
    return F.when(
        s.rlike(LOCAL_TS_RE),
        norm.try_cast("timestamp_ntz"),
    )


def latest_first(ts: Column) -> Column:
    """A key whose ascending order is the descending order of local timestamps, null last.

    It is the time still to pass until a far day, on the clock of the
    timestamps themselves: no time zone takes part.  Used to pick the latest
    row with ``min_by``, so that the choice aggregates map-side.
    """
    return F.struct(ts.isNull(), F.lit("9999-12-31 23:59:59").cast("timestamp_ntz") - ts)


def strftime_shape(fmt: str) -> str:
    """The Java regular expression for the shape of a strftime pattern.

    ``%Y`` is four digits, ``%m %d %H %M %S`` two digits, any other character
    is literal.  Only the formats in :data:`SUPPORTED_DATE_FORMATS` are
    accepted; any other raises ``ValueError`` so that a job fails before it
    reads data.
    """
    if fmt not in SUPPORTED_DATE_FORMATS:
        raise ValueError(f"unsupported date format {fmt!r}; expected one of {SUPPORTED_DATE_FORMATS}")
    out = []
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%" and i + 1 < len(fmt) and fmt[i + 1] in _STRFTIME_WIDTH:
            out.append(r"\d{%d}" % _STRFTIME_WIDTH[fmt[i + 1]])
            i += 2
            continue
        out.append(re.escape(ch))
        i += 1
    return r"\A" + "".join(out) + r"\z"
