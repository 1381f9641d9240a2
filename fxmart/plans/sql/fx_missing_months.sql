-- Month starts with no row between each lookup currency's first and last month.
WITH present AS (
    SELECT DISTINCT r.country_currency_code, CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) AS month
    FROM exchange_rate_raw r
    WHERE regexp_full_match(r.date, '\d{4}-\d{2}-01') AND try_strptime(r.date, '%Y-%m-%d') IS NOT NULL
      AND r.country_currency_code IN (SELECT country_currency_code FROM currency_lookup)
), span AS (
    SELECT country_currency_code, MIN(month) AS lo, MAX(month) AS hi FROM present GROUP BY 1
), months AS (
    SELECT country_currency_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
)
SELECT m.country_currency_code, strftime(m.month, '%Y-%m-%d') AS date
FROM months m ANTI JOIN present p ON p.country_currency_code = m.country_currency_code AND p.month = m.month
