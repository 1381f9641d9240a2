-- Year, month and day of each distinct exact date text.
SELECT date_text, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month, CAST(day(dt) AS INTEGER) AS day
FROM (SELECT date_text, CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date_text, '%Y-%m-%d') END AS dt
      FROM (SELECT DISTINCT date AS date_text FROM exchange_rate_raw WHERE date IS NOT NULL))
