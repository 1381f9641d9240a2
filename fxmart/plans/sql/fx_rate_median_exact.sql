-- Exact lower median (rank ceil(n/2)) per (country_code, year); the approximate query must stay within 1% of the rank.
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
), ranked AS (
    SELECT country_code, year, exchange_rate,
           row_number() OVER (PARTITION BY country_code, year ORDER BY exchange_rate) AS rk,
           COUNT(exchange_rate) OVER (PARTITION BY country_code, year) AS n
    FROM stg WHERE exchange_rate IS NOT NULL
), groups AS (SELECT DISTINCT country_code, year FROM stg)
SELECT g.country_code, g.year, r.exchange_rate AS median_rate
FROM groups g LEFT JOIN ranked r
  ON r.country_code IS NOT DISTINCT FROM g.country_code AND r.year IS NOT DISTINCT FROM g.year AND r.rk = CAST(ceil(r.n / 2.0) AS BIGINT)
