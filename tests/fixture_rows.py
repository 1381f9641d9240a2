"""Hand-made payloads and lookups of the FX and indicator branches.

All values are made up for the tests; they are not market data.
"""

from __future__ import annotations

import datetime as dt

LOOKUP = [
    ("EGP", "EGY", "Egypt"),
    ("SAR", "SAU", "Saudi Arabia"),
    ("AED", "ARE", "United Arab Emirates"),
    ("QAR", "QAT", "Qatar"),
    ("KWD", "KWT", "Kuwait"),
]
LOOKUP_DDL = "country_currency_code string, country_code string, country_name string"

FX_PAYLOADS = [
    (1, "2024-01-15", '{"timestamp":1704153599,"rates":{"EGP":30.9,"SAR":3.75,"AED":3.6725,"QAR":3.641,"KWD":0.3065}}'),
    (2, "2024-02-01", '{"timestamp":1706831999,"rates":{"EGP":30.901,"SAR":3.75,"AED":3.6724,"KWD":0.3075,"XXX":2}}'),
    (3, "2025-01-01", '{"timestamp":1735775999,"rates":{"EGP":50.8,"QAR":null}}'),
    (4, "2025-02-01", '{"timestamp":1738454399,"rates":{}}'),
]
FX_PAYLOAD_DDL = "payload_id bigint, run_date string, fetched_at timestamp, http_status int, body string"


def fx_payload_rows(ids=(1, 2, 3, 4)):
    base = dt.datetime(2025, 3, 1)
    return [(i, d, base + dt.timedelta(hours=i), 200, b) for i, d, b in FX_PAYLOADS if i in ids]


INDICATOR_BODY = (
    '[{"page":1,"pages":1,"total":3},'
    '[{"countryiso3code":"EGY","country":{"value":"Egypt, Arab Rep."},'
    '"indicator":{"id":"FP.CPI.TOTL.ZG","value":"Inflation, consumer prices (annual %)"},"date":"2024","value":null},'
    '{"countryiso3code":"EGY","country":{"value":"Egypt, Arab Rep."},'
    '"indicator":{"id":"FP.CPI.TOTL.ZG","value":"Inflation, consumer prices (annual %)"},"date":"2023","value":33.5},'
    '{"countryiso3code":"EGY","country":{"value":"Egypt, Arab Rep."},'
    '"indicator":{"id":"FP.CPI.TOTL.ZG","value":"Inflation, consumer prices (annual %)"},"date":"2022","value":0}]]'
)
INDICATOR_PAYLOAD_DDL = (
    "payload_id bigint, country_request string, indicator_request string, page int, per_page int, "
    "http_status int, fetched_at timestamp, body string"
)


def indicator_payload(pid, body, status=200, country="EGY", indicator="FP.CPI.TOTL.ZG", page=1):
    return (pid, country, indicator, page, 100, status, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=pid), body)
