-- Lookup currencies' months missing from the raw table within its month span, and whether a payload offers them.
WITH good AS (
    SELECT payload_id, run_date, fetched_at, body,
           strftime(date_trunc('month', try_cast(run_date AS DATE)), '%Y-%m-%d') AS date
    FROM fx_payloads
    WHERE http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT' END, false)
), present AS (
    SELECT DISTINCT country_currency_code, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS month
    FROM exchange_rate_raw
    WHERE regexp_full_match(date, '\d{4}-\d{2}-01') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
), span AS (SELECT MIN(month) AS lo, MAX(month) AS hi FROM present),
pairs AS (
    SELECT l.country_currency_code, CAST(unnest(generate_series(s.lo, s.hi, INTERVAL 1 MONTH)) AS DATE) AS month
    FROM currency_lookup l, span s WHERE s.lo IS NOT NULL
), missing AS (
    SELECT p.country_currency_code, strftime(p.month, '%Y-%m-%d') AS date
    FROM pairs p ANTI JOIN present x ON x.country_currency_code = p.country_currency_code AND x.month = p.month
), offered AS (
    SELECT DISTINCT date, unnest(json_keys(body, '$.rates')) AS country_currency_code FROM good
)
SELECT m.country_currency_code, m.date,
       EXISTS (SELECT 1 FROM offered o WHERE o.date = m.date AND o.country_currency_code = m.country_currency_code) AS available
FROM missing m
