"""Column expressions shared by the operators."""

from fxmart.functions.parsing import (
    date_parts,
    latest_first,
    exact_date,
    month_start,
    parse_int_text,
    parse_local_timestamp,
    rate_to_decimal,
    strftime_shape,
    strip_outer,
)
from fxmart.functions.payloads import (
    fx_payload_reason,
    fx_rates_variant,
    indicator_data,
    indicator_payload_reason,
    parse_body,
)

__all__ = [
    "date_parts",
    "latest_first",
    "exact_date",
    "month_start",
    "parse_int_text",
    "parse_local_timestamp",
    "rate_to_decimal",
    "strftime_shape",
    "strip_outer",
    "fx_payload_reason",
    "fx_rates_variant",
    "indicator_data",
    "indicator_payload_reason",
    "parse_body",
]
