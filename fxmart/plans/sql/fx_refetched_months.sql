-- Payloads of months fetched more than once, ranked.
WITH p AS (
    SELECT payload_id, fetched_at, strftime(date_trunc('month', try_cast(run_date AS DATE)), '%Y-%m-%d') AS date FROM fx_payloads
), r AS (
    SELECT payload_id, date,
           CAST(row_number() OVER (PARTITION BY date ORDER BY fetched_at, payload_id) AS INTEGER) AS fetch_no,
           CAST(COUNT(*) OVER (PARTITION BY date) AS INTEGER) AS fetches
    FROM p
)
SELECT * FROM r WHERE fetches >= 2
