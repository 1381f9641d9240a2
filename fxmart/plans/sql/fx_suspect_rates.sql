-- Rates more than twice or less than half the median of their currency and year.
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
    SELECT country_currency_code AS code, year, date, exchange_rate AS rate,
           row_number() OVER (PARTITION BY country_currency_code, year ORDER BY exchange_rate) AS nth,
           COUNT(*) OVER (PARTITION BY country_currency_code, year) AS n
    FROM stg WHERE country_currency_code IS NOT NULL AND exchange_rate IS NOT NULL AND year IS NOT NULL
), typical AS (
    SELECT code, year, CAST((min(rate) + max(rate)) * 0.5 AS DECIMAL(9,4)) AS middle
    FROM ranked WHERE nth IN ((n + 1) // 2, n // 2 + 1) GROUP BY 1, 2
)
SELECT r.code AS country_currency_code, r.date, r.rate AS exchange_rate, t.middle AS typical_rate, COUNT(*) AS row_count
FROM ranked r JOIN typical t ON t.code = r.code AND t.year = r.year
WHERE t.middle > 0 AND (r.rate > 2 * t.middle OR 2 * r.rate < t.middle)
GROUP BY 1, 2, 3, 4
