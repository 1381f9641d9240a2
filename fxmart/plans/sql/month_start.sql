-- Month start of each payload's run date.
SELECT payload_id, run_date, strftime(date_trunc('month', try_cast(run_date AS DATE)), '%Y-%m-%d') AS date FROM fx_payloads
