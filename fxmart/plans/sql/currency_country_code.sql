-- Lookup country code of each raw row's exact currency code.
SELECT r.country_currency_code, l.country_code
FROM exchange_rate_raw r LEFT JOIN currency_lookup l ON r.country_currency_code = l.country_currency_code
