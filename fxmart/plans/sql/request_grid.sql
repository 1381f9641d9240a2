-- Every lookup country with every active indicator.
SELECT DISTINCT l.country_code, c.indicator_code
FROM currency_lookup l CROSS JOIN (SELECT indicator_code FROM indicator_catalog WHERE active) c
