-- The raw exchange-rate table as stored.
SELECT country_name, country_currency_code, usd_exchange_rate, date_timestamp, date, source FROM exchange_rate_raw
