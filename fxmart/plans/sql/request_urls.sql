-- Request URLs: one for each run month, one for each country and active indicator.
SELECT DISTINCT 'fx' AS kind, strftime(date_trunc('month', try_cast(run_date AS DATE)), '%Y-%m-%d') AS request_key,
       'https://openexchangerates.org/api/historical/' || strftime(date_trunc('month', try_cast(run_date AS DATE)), '%Y-%m-%d') || '.json?symbols='
       || (SELECT string_agg(country_currency_code, ',' ORDER BY country_currency_code) FROM currency_lookup) AS url
FROM fx_payloads
UNION ALL
SELECT 'indicator', l.country_code || '/' || c.indicator_code,
       'https://api.worldbank.org/v2/countries/' || l.country_code || '/indicators/' || c.indicator_code || '?format=json&per_page=100'
FROM (SELECT DISTINCT country_code FROM currency_lookup) l, indicator_catalog c WHERE c.active
