-- FX-side and indicator-side country codes.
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
), fx AS (SELECT DISTINCT country_code FROM stg WHERE country_code IS NOT NULL),
ind AS (SELECT DISTINCT country_code FROM indicator_raw WHERE country_code IS NOT NULL AND country_code <> '')
SELECT coalesce(fx.country_code, ind.country_code) AS country_code,
       fx.country_code IS NOT NULL AS in_fx, ind.country_code IS NOT NULL AS in_indicators
FROM fx FULL OUTER JOIN ind ON fx.country_code = ind.country_code
