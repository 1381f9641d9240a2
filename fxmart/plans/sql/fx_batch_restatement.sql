-- Yearly averages that differ between the raw table before and after the merge of the batches.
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
), both_tables AS (
    SELECT 'old' AS side, country_name, country_currency_code, usd_exchange_rate, date FROM exchange_rate_raw
    UNION ALL SELECT 'new', country_name, country_currency_code, usd_exchange_rate, date FROM merged
), stg AS (
    SELECT
        r.side,
        l.country_code,
        r.country_name,
        r.country_currency_code,
        CASE WHEN regexp_full_match(regexp_replace(r.usd_exchange_rate, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN try_cast(regexp_replace(r.usd_exchange_rate, '^\s+|\s+$', '', 'g') AS DECIMAL(8,3)) END AS exchange_rate,
        r.date,
        CAST(year(d.dt) AS INTEGER) AS year,
        CAST(month(d.dt) AS INTEGER) AS month,
        CAST(day(d.dt) AS INTEGER) AS day
    FROM both_tables r
    LEFT JOIN currency_lookup l ON r.country_currency_code = l.country_currency_code
    CROSS JOIN LATERAL (
        SELECT CASE WHEN regexp_full_match(r.date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(r.date, '%Y-%m-%d') END AS dt
    ) d
), sums AS (
    SELECT side, country_code, year, SUM(CAST(exchange_rate * 1000 AS BIGINT))::HUGEINT AS s, COUNT(exchange_rate) AS n
    FROM stg GROUP BY 1, 2, 3
), means AS (
    SELECT side, country_code, year,
           CAST(CAST(CASE WHEN n = 0 THEN NULL
                          WHEN s < 0 THEN -((2 * (-s) + n) // (2 * n))
                          ELSE (2 * s + n) // (2 * n) END AS DECIMAL(18,0)) * 0.001 AS DECIMAL(10,3)) AS mean
    FROM sums
)
SELECT b.country_code, b.year, a.side IS NULL AS is_new, a.mean AS old_avg, b.mean AS new_avg
FROM (SELECT * FROM means WHERE side = 'new') b
LEFT JOIN (SELECT * FROM means WHERE side = 'old') a
  ON a.country_code IS NOT DISTINCT FROM b.country_code AND a.year IS NOT DISTINCT FROM b.year
WHERE a.side IS NULL OR a.mean IS DISTINCT FROM b.mean
