-- Cross rates between the positive quotes of each month's latest snapshot.
WITH good AS (
    SELECT payload_id, run_date, fetched_at, body,
           strftime(date_trunc('month', try_cast(run_date AS DATE)), '%Y-%m-%d') AS date
    FROM fx_payloads
    WHERE http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT' END, false)
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM good WHERE date IS NOT NULL)
    WHERE rn = 1
), quotes AS (
    SELECT date, k, TRY_CAST(json_extract_string(body, '$.rates."' || k || '"') AS DOUBLE) AS r
    FROM (SELECT date, body, unnest(json_keys(body, '$.rates')) AS k FROM latest)
)
SELECT a.date, a.k AS base, b.k AS quote, b.r / a.r AS cross_rate
FROM quotes a JOIN quotes b ON a.date = b.date AND a.k <> b.k
WHERE a.r > 0 AND b.r > 0
