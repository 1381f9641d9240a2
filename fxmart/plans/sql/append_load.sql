-- Raw rows followed by every batch row, repeats kept.
SELECT country_name, country_currency_code, usd_exchange_rate, date_timestamp, date, source FROM exchange_rate_raw
UNION ALL
SELECT country_name, country_currency_code, usd_exchange_rate, date_timestamp, date, source FROM fx_batch_rows
