-- Raw rows whose name is NULL or differs from the lookup.
SELECT r.country_currency_code, r.country_name, l.country_name AS lookup_name, COUNT(*) AS row_count
FROM exchange_rate_raw r JOIN currency_lookup l ON r.country_currency_code = l.country_currency_code
WHERE r.country_name IS DISTINCT FROM l.country_name
GROUP BY 1, 2, 3
