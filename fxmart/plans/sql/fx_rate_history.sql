-- Versions of each monthly rate: runs of equal rates in fetch order.
WITH good AS (
    SELECT payload_id, run_date, fetched_at, body FROM fx_payloads
    WHERE http_status = 200
      AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT' END, false)
), entries AS (
    SELECT payload_id, fetched_at, strftime(date_trunc('month', try_cast(run_date AS DATE)), '%Y-%m-%d') AS date,
           body, unnest(json_keys(body, '$.rates')) AS k
    FROM good
), fetched AS (
    SELECT k AS country_currency_code, date, fetched_at, payload_id, TRY_CAST(json_extract_string(body, '$.rates."' || k || '"') AS DOUBLE) AS rate
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY k, date, fetched_at ORDER BY payload_id DESC) = 1
), starts AS (
    SELECT * FROM fetched
    WINDOW w AS (PARTITION BY country_currency_code, date ORDER BY fetched_at)
    QUALIFY row_number() OVER w = 1 OR rate IS DISTINCT FROM lag(rate) OVER w
)
SELECT country_currency_code, date, rate, payload_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY country_currency_code, date ORDER BY fetched_at) AS valid_to
FROM starts
