-- Yearly mean per (country_code, year), computed in integer thousandths and rounded half away from zero.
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
, sums AS (
    SELECT country_code, year,
           SUM(CAST(exchange_rate * 1000 AS BIGINT))::HUGEINT AS s,
           COUNT(exchange_rate) AS n
    FROM stg GROUP BY country_code, year
)
SELECT country_code,
       CAST(CAST(CASE WHEN n = 0 THEN NULL
                      WHEN s < 0 THEN -((2 * (-s) + n) // (2 * n))
                      ELSE (2 * s + n) // (2 * n) END AS DECIMAL(18,0)) * 0.001 AS DECIMAL(10,3)) AS avg_usd_exchange_rate,
       year
FROM sums
