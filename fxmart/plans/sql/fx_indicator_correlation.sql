-- Pearson correlation of the yearly rate with each current indicator series.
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
), sums AS (
    SELECT country_code, year,
           SUM(CAST(exchange_rate * 1000 AS BIGINT))::HUGEINT AS s,
           COUNT(exchange_rate) AS n
    FROM stg GROUP BY country_code, year
), avg AS (
    SELECT country_code,
           CAST(CAST(CASE WHEN n = 0 THEN NULL
                          WHEN s < 0 THEN -((2 * (-s) + n) // (2 * n))
                          ELSE (2 * s + n) // (2 * n) END AS DECIMAL(18,0)) * 0.001 AS DECIMAL(10,3)) AS avg_usd_exchange_rate,
           year
    FROM sums
), rates AS (
    SELECT * FROM avg WHERE country_code IS NOT NULL AND year IS NOT NULL AND avg_usd_exchange_rate IS NOT NULL
),counted AS (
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
), panel AS (
    SELECT r.country_code, c.indicator_code, CAST(r.avg_usd_exchange_rate AS DOUBLE) AS x, c.value AS y
    FROM rates r JOIN cur c ON c.country_code = r.country_code AND c.year = r.year
)
SELECT country_code, indicator_code, COUNT(*) AS n_years,
       CASE WHEN COUNT(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation
FROM panel GROUP BY 1, 2
