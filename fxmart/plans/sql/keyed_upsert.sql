-- Raw table after merging the accepted batches in (loaded_at, batch_id) order.
WITH batches AS (
    SELECT batch_id, loaded_at AS o1, batch_id AS o2, country_name, country_currency_code, usd_exchange_rate, date_timestamp, date, source
    FROM fx_batch_rows
), accepted AS (
    SELECT * FROM batches WHERE batch_id NOT IN (
        SELECT batch_id FROM batches WHERE country_currency_code IS NOT NULL AND date IS NOT NULL
        GROUP BY batch_id, country_currency_code, date HAVING COUNT(*) > 1)
), per_key AS (
    SELECT country_currency_code, date,
           arg_min_null(country_name, (o1, o2)) AS first_name,
           arg_max_null(usd_exchange_rate, (o1, o2)) AS rate,
           arg_max_null(date_timestamp, (o1, o2)) AS ts,
           arg_max_null(source, (o1, o2)) AS src
    FROM accepted WHERE country_currency_code IS NOT NULL AND date IS NOT NULL
    GROUP BY 1, 2
), updated AS (
    SELECT t.country_name,
           t.country_currency_code,
           CASE WHEN k.country_currency_code IS NOT NULL THEN k.rate ELSE t.usd_exchange_rate END AS usd_exchange_rate,
           CASE WHEN k.country_currency_code IS NOT NULL THEN k.ts ELSE t.date_timestamp END AS date_timestamp,
           t.date,
           CASE WHEN k.country_currency_code IS NOT NULL THEN k.src ELSE t.source END AS source
    FROM exchange_rate_raw t
    LEFT JOIN per_key k ON k.country_currency_code = t.country_currency_code AND k.date = t.date
), inserted AS (
    SELECT k.first_name AS country_name, k.country_currency_code, k.rate AS usd_exchange_rate, k.ts AS date_timestamp, k.date, k.src AS source
    FROM per_key k
    ANTI JOIN exchange_rate_raw t ON t.country_currency_code = k.country_currency_code AND t.date = k.date
), merged AS (
    SELECT * FROM updated
    UNION ALL SELECT * FROM inserted
    UNION ALL SELECT country_name, country_currency_code, usd_exchange_rate, date_timestamp, date, source
              FROM accepted WHERE country_currency_code IS NULL OR date IS NULL
)
SELECT * FROM merged
