-- Out-of-bounds counts (inclusive bounds, NULL passes).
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
SELECT 'exchange_rate' AS column_name, COUNT(*) FILTER (WHERE exchange_rate < 0) AS failures FROM stg
UNION ALL SELECT 'year', COUNT(*) FILTER (WHERE year < 1900 OR year > 2100) FROM stg
UNION ALL SELECT 'month', COUNT(*) FILTER (WHERE month < 1 OR month > 12) FROM stg
UNION ALL SELECT 'day', COUNT(*) FILTER (WHERE day < 1 OR day > 31) FROM stg
