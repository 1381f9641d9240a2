-- Every declared rule's failures for each incoming batch.
WITH stg AS (
    SELECT
        r.batch_id,
        l.country_code,
        r.country_name,
        r.country_currency_code,
        CASE WHEN regexp_full_match(regexp_replace(r.usd_exchange_rate, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN try_cast(regexp_replace(r.usd_exchange_rate, '^\s+|\s+$', '', 'g') AS DECIMAL(8,3)) END AS exchange_rate,
        r.date,
        CAST(year(d.dt) AS INTEGER) AS year,
        CAST(month(d.dt) AS INTEGER) AS month,
        CAST(day(d.dt) AS INTEGER) AS day
    FROM fx_batch_rows r
    LEFT JOIN currency_lookup l ON r.country_currency_code = l.country_currency_code
    CROSS JOIN LATERAL (
        SELECT CASE WHEN regexp_full_match(r.date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(r.date, '%Y-%m-%d') END AS dt
    ) d
)
, cells AS (
    SELECT s.batch_id, u.column_name, u.txt, u.num
    FROM stg s,
    LATERAL (VALUES
        ('country_code', CAST(country_code AS VARCHAR), TRY_CAST(country_code AS DOUBLE)),
        ('country_name', CAST(country_name AS VARCHAR), TRY_CAST(country_name AS DOUBLE)),
        ('country_currency_code', CAST(country_currency_code AS VARCHAR), TRY_CAST(country_currency_code AS DOUBLE)),
        ('exchange_rate', CAST(exchange_rate AS VARCHAR), TRY_CAST(exchange_rate AS DOUBLE)),
        ('date', CAST(date AS VARCHAR), TRY_CAST(date AS DOUBLE)),
        ('year', CAST(year AS VARCHAR), TRY_CAST(year AS DOUBLE)),
        ('month', CAST(month AS VARCHAR), TRY_CAST(month AS DOUBLE)),
        ('day', CAST(day AS VARCHAR), TRY_CAST(day AS DOUBLE))
    ) u(column_name, txt, num)
), flagged AS (
    SELECT c.batch_id, r.rule_id,
           CASE r.check_name
               WHEN 'not_null' THEN c.txt IS NULL
               WHEN 'accepted_values' THEN c.txt IS NOT NULL AND NOT list_contains(coalesce(r.accepted, []), c.txt)
               WHEN 'between' THEN c.txt IS NOT NULL AND ((r.lo IS NOT NULL AND c.num < r.lo) OR (r.hi IS NOT NULL AND c.num > r.hi))
               WHEN 'date_format' THEN c.txt IS NOT NULL AND NOT regexp_full_match(c.txt,
                    replace(replace(replace(replace(replace(replace(r.fmt, '%Y', '\d{4}'), '%m', '\d{2}'), '%d', '\d{2}'), '%H', '\d{2}'), '%M', '\d{2}'), '%S', '\d{2}'))
           END AS bad
    FROM cells c JOIN check_rules r ON r.column_name = c.column_name
)
, batches AS (SELECT DISTINCT batch_id FROM fx_batch_rows)
SELECT b.batch_id, r.rule_id, coalesce(f.failures, 0) AS failures,
       CASE WHEN coalesce(f.failures, 0) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM batches b CROSS JOIN check_rules r
LEFT JOIN (SELECT batch_id, rule_id, COUNT(*) FILTER (WHERE bad) AS failures FROM flagged GROUP BY 1, 2) f
  ON f.batch_id = b.batch_id AND f.rule_id = r.rule_id
