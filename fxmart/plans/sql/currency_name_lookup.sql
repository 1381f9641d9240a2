-- Lookup name of each batch row's exact currency code.
SELECT b.batch_id, b.country_currency_code, l.country_name AS lookup_name
FROM fx_batch_rows b LEFT JOIN currency_lookup l ON b.country_currency_code = l.country_currency_code
