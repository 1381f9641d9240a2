-- The raw table after a CSV round trip: empty strings become NULL.
SELECT nullif(country_name, '') AS country_name, nullif(country_currency_code, '') AS country_currency_code,
       nullif(usd_exchange_rate, '') AS usd_exchange_rate, nullif(date_timestamp, '') AS date_timestamp,
       nullif(date, '') AS date, nullif(source, '') AS source FROM exchange_rate_raw
