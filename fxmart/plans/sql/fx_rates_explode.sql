-- One raw row per rates entry of every usable rates document.
WITH good AS (
    SELECT payload_id, run_date, fetched_at, body FROM fx_payloads
    WHERE http_status = 200
      AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT' END, false)
), entries AS (
    SELECT payload_id, run_date, fetched_at, body, unnest(json_keys(body, '$.rates')) AS k FROM good
), fx_rows AS (
    SELECT e.payload_id, e.fetched_at, l.country_name, e.k AS country_currency_code,
           coalesce(regexp_replace(regexp_replace(CAST(TRY_CAST(json_extract_string(e.body, '$.rates."' || e.k || '"') AS DECIMAL(38,18)) AS VARCHAR),
                                                 '(\.\d*?)0+$', '\1'), '\.$', ''),
                    json_extract_string(e.body, '$.rates."' || e.k || '"')) AS usd_exchange_rate,
           CAST(TRY_CAST(json_extract_string(e.body, '$.timestamp') AS BIGINT) AS VARCHAR) AS date_timestamp,
           strftime(date_trunc('month', try_cast(e.run_date AS DATE)), '%Y-%m-%d') AS date,
           'open_exchange_rates' AS source
    FROM entries e LEFT JOIN currency_lookup l ON l.country_currency_code = e.k
)
SELECT payload_id, country_name, country_currency_code, usd_exchange_rate, date_timestamp, date, source FROM fx_rows
