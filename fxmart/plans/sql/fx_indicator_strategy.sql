-- Yearly return of buying where an indicator grew more than in the median country two years before, and selling the others.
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
), traded AS (
    SELECT m.country_code, m.at // 12 AS year, ln((CAST(a.s AS DOUBLE) / a.n) / (CAST(m.s AS DOUBLE) / m.n)) AS gain,
           CASE WHEN a.s * b.n < b.s * a.n THEN 1 WHEN a.s * b.n > b.s * a.n THEN -1 ELSE 0 END AS position
    FROM monthly m
    JOIN monthly a ON a.country_code = m.country_code AND a.at = m.at - 1
    JOIN monthly b ON b.country_code = m.country_code AND b.at = m.at - 2
    WHERE m.s > 0 AND a.s > 0 AND b.s > 0
), returns AS (
    SELECT country_code, CAST(year AS INTEGER) AS year, COUNT(*) AS months,
           round(SUM(gain), 9) AS hold_return, round(SUM(gain * position), 9) AS strategy_return
    FROM traded GROUP BY 1, 2
), counted AS (
    SELECT country_code, indicator_code, CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?\d+') THEN try_cast(regexp_replace(year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS year,
           country_name, indicator_name, value, date_retrieved,
           CASE WHEN regexp_full_match(regexp_replace(date_retrieved, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(replace(regexp_replace(date_retrieved, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM indicator_raw
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY country_code, indicator_code, year
        ORDER BY ts DESC NULLS LAST, value DESC, country_name ASC NULLS FIRST, indicator_name ASC NULLS FIRST) AS rn
    FROM counted
    WHERE value IS NOT NULL AND country_code IS NOT NULL AND country_code <> ''
      AND indicator_code IS NOT NULL AND year IS NOT NULL
), cur AS (
    SELECT country_code, indicator_code, year, country_name, indicator_name, value, date_retrieved
    FROM ranked WHERE rn = 1
), growth AS (
SELECT c.country_code, c.indicator_code, c.year, c.value, p.value AS prev_value,
       CASE WHEN p.value IS NOT NULL AND p.value <> 0 THEN 100.0 * (c.value - p.value) / abs(p.value) END AS growth_pct
FROM cur c LEFT JOIN cur p
  ON p.country_code = c.country_code AND p.indicator_code = c.indicator_code AND p.year = c.year - 1
), signals AS (
    SELECT g.indicator_code, r.year, r.hold_return AS r, round(g.growth_pct, 6) AS signal,
           median(round(g.growth_pct, 6)) OVER (PARTITION BY g.indicator_code, r.year) AS middle
    FROM returns r JOIN growth g ON g.country_code = r.country_code AND g.year = r.year - 2
    WHERE g.growth_pct IS NOT NULL
)
SELECT indicator_code, year, COUNT(*) FILTER (signal > middle) AS bought, COUNT(*) FILTER (signal < middle) AS sold,
       avg(r) FILTER (signal > middle) - avg(r) FILTER (signal < middle) AS strategy_return
FROM signals GROUP BY 1, 2 HAVING bought > 0 AND sold > 0
