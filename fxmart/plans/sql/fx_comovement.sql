-- Correlation of the monthly gains of every two countries over their shared months.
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
), monthly AS (
    SELECT country_code, year * 12 + month - 1 AS at, SUM(CAST(exchange_rate * 1000 AS BIGINT))::HUGEINT AS s, COUNT(*)::HUGEINT AS n
    FROM stg WHERE country_code IS NOT NULL AND exchange_rate IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY 1, 2
), gains AS (
    SELECT m.country_code, m.at, ln((CAST(a.s AS DOUBLE) / a.n) / (CAST(m.s AS DOUBLE) / m.n)) AS gain
    FROM monthly m JOIN monthly a ON a.country_code = m.country_code AND a.at = m.at - 1
    WHERE m.s > 0 AND a.s > 0
)
SELECT a.country_code AS country_a, b.country_code AS country_b, COUNT(*) AS n_months,
       CASE WHEN COUNT(*) >= 3 AND max(a.gain) - min(a.gain) > 1e-12 AND max(b.gain) - min(b.gain) > 1e-12 THEN corr(a.gain, b.gain) END AS correlation
FROM gains a JOIN gains b ON a.at = b.at AND a.country_code < b.country_code
GROUP BY 1, 2
