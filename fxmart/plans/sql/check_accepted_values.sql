-- Staged values outside the lookup's lists.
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
)
SELECT 'country_code' AS column_name, country_code AS value, COUNT(*) AS n FROM stg
 WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM currency_lookup) GROUP BY 1, 2
UNION ALL
SELECT 'country_name', country_name, COUNT(*) FROM stg
 WHERE country_name IS NOT NULL AND country_name NOT IN (SELECT country_name FROM currency_lookup) GROUP BY 1, 2
UNION ALL
SELECT 'country_currency_code', country_currency_code, COUNT(*) FROM stg
 WHERE country_currency_code IS NOT NULL AND country_currency_code NOT IN (SELECT country_currency_code FROM currency_lookup) GROUP BY 1, 2
