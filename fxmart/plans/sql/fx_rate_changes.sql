-- Month-over-month change of the mean monthly rate per currency.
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
, monthly AS (
    SELECT country_currency_code, year, month, CAST(SUM(exchange_rate) AS DOUBLE) / COUNT(exchange_rate) AS monthly_rate
    FROM stg
    WHERE country_currency_code IS NOT NULL AND exchange_rate IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT m.country_currency_code, m.year, m.month, m.monthly_rate, p.monthly_rate AS prev_rate,
       CASE WHEN p.monthly_rate IS NOT NULL AND p.monthly_rate <> 0
            THEN 100.0 * (m.monthly_rate - p.monthly_rate) / p.monthly_rate END AS change_pct
FROM monthly m
LEFT JOIN monthly p
  ON p.country_currency_code = m.country_currency_code
 AND p.year * 12 + p.month = m.year * 12 + m.month - 1
