-- Monthly rates with the indicator values retrieved before each month began.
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
), counted AS (
    SELECT country_code, indicator_code, CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?\d+') THEN try_cast(regexp_replace(year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS year,
           country_name, indicator_name, value, date_retrieved,
           CASE WHEN regexp_full_match(regexp_replace(date_retrieved, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(replace(regexp_replace(date_retrieved, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM indicator_raw
), known AS (
    SELECT m.country_code, strftime(make_date(CAST(m.at // 12 AS INTEGER), CAST(m.at % 12 + 1 AS INTEGER), 1), '%Y-%m-%d') AS date, c.indicator_code,
           CAST(m.s AS DOUBLE) / 1000 / m.n AS monthly_rate, c.year AS indicator_year, c.value AS indicator_value,
           row_number() OVER (PARTITION BY m.country_code, m.at, c.indicator_code ORDER BY c.year DESC, c.ts DESC, c.value DESC) AS rn
    FROM monthly m JOIN counted c
      ON c.country_code = m.country_code AND c.ts < make_date(CAST(m.at // 12 AS INTEGER), CAST(m.at % 12 + 1 AS INTEGER), 1)
    WHERE c.value IS NOT NULL AND c.country_code <> '' AND c.indicator_code IS NOT NULL AND c.year IS NOT NULL
)
SELECT country_code, date, indicator_code, monthly_rate, indicator_year, indicator_value FROM known WHERE rn = 1
