-- Row count and latest exact date per currency code.
SELECT country_currency_code, COUNT(*) AS row_count,
       CAST(MAX(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date, '%Y-%m-%d') END) AS DATE) AS last_date
FROM exchange_rate_raw GROUP BY country_currency_code
