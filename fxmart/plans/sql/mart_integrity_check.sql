-- Repeated keys of the four marts, and fact rows without a dimension row.
WITH stg AS (
    SELECT
        l.country_code,
        r.country_name,
        r.country_currency_code,
        CASE WHEN regexp_full_match(regexp_replace(r.usd_exchange_rate, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN try_cast(regexp_replace(r.usd_exchange_rate, '^\s+|\s+$', '', 'g') AS DECIMAL(8,3)) END AS exchange_rate,
        r.date,
        CAST(year(d.dt) AS INTEGER) AS year,
        CAST(month(d.dt) AS INTEGER) AS month,
        CAST(day(d.dt) AS INTEGER) AS day
    FROM exchange_rate_raw r
    LEFT JOIN currency_lookup l ON r.country_currency_code = l.country_currency_code
    CROSS JOIN LATERAL (
        SELECT CASE WHEN regexp_full_match(r.date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(r.date, '%Y-%m-%d') END AS dt
    ) d
), countries AS (
    SELECT DISTINCT country_code, country_name, country_currency_code FROM stg
), indicators AS (
    SELECT DISTINCT indicator_code, indicator_name FROM indicator_raw
), averages AS (
    SELECT DISTINCT country_code, year FROM stg
), facts AS (
    SELECT country_code, indicator_code, CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?\d+') THEN try_cast(regexp_replace(year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS year
    FROM indicator_raw
)
SELECT 'dim_countries' AS mart, 'unique' AS check_name, 'country_code' AS column_names, COUNT(*) AS failures
FROM (SELECT country_code FROM countries WHERE country_code IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'dim_indicators', 'unique', 'indicator_code', COUNT(*)
FROM (SELECT indicator_code FROM indicators WHERE indicator_code IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'fct_usd_avg', 'unique', 'country_code,year', 0
UNION ALL SELECT 'fct_worldbank', 'unique', 'country_code,indicator_code,year', COUNT(*)
FROM (SELECT 1 FROM facts WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
      GROUP BY country_code, indicator_code, year HAVING COUNT(*) > 1)
UNION ALL SELECT 'fct_usd_avg', 'relationship', 'country_code', COUNT(*)
FROM averages a WHERE country_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM countries d WHERE d.country_code = a.country_code)
UNION ALL SELECT 'fct_worldbank', 'relationship', 'country_code', COUNT(*)
FROM facts f WHERE country_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM countries d WHERE d.country_code = f.country_code)
UNION ALL SELECT 'fct_worldbank', 'relationship', 'indicator_code', COUNT(*)
FROM facts f WHERE indicator_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM indicators d WHERE d.indicator_code = f.indicator_code)
