-- Per run month: payloads, usable payloads, first usable fetch and days from month start.
WITH p AS (
    SELECT payload_id, fetched_at, strftime(date_trunc('month', try_cast(run_date AS DATE)), '%Y-%m-%d') AS date,
           coalesce(http_status = 200, false)
               AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT' END, false) AS usable
    FROM fx_payloads
), agg AS (
    SELECT date, COUNT(*) AS payloads, COUNT(*) FILTER (WHERE usable) AS usable,
           MIN(CASE WHEN usable THEN fetched_at END) AS first_usable_fetch
    FROM p GROUP BY date
)
SELECT date, payloads, usable, first_usable_fetch,
       CAST(floor((epoch(first_usable_fetch) - epoch(CAST(date AS DATE))) / 86400) AS INTEGER) AS lag_days
FROM agg
