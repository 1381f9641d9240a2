-- Countries with a current value per indicator and year.
WITH counted AS (
    SELECT country_code, indicator_code, CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?\d+') THEN try_cast(regexp_replace(year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS year,
           country_name, indicator_name, value, date_retrieved,
           CASE WHEN regexp_full_match(regexp_replace(date_retrieved, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(replace(regexp_replace(date_retrieved, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM indicator_raw
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY country_code, indicator_code, year
        ORDER BY ts DESC NULLS LAST, value DESC, country_name ASC NULLS FIRST, indicator_name ASC NULLS FIRST) AS rn
    FROM counted
    WHERE value IS NOT NULL AND country_code IS NOT NULL AND country_code <> ''
      AND indicator_code IS NOT NULL AND year IS NOT NULL
), cur AS (
    SELECT country_code, indicator_code, year, country_name, indicator_name, value, date_retrieved
    FROM ranked WHERE rn = 1
)
SELECT indicator_code, year, COUNT(*) AS countries FROM cur GROUP BY 1, 2
