-- Observations loaded more than once.
SELECT country_code, indicator_code, year, COUNT(*) AS copies,
       COUNT(DISTINCT value) AS distinct_values, COUNT(DISTINCT date_retrieved) AS loads
FROM indicator_raw GROUP BY country_code, indicator_code, year HAVING COUNT(*) > 1
