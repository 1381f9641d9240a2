-- Indicator codes with two or more names.
SELECT indicator_code, list_sort(list(DISTINCT indicator_name)) AS names, CAST(COUNT(DISTINCT indicator_name) AS INTEGER) AS n_names
FROM indicator_raw WHERE indicator_code IS NOT NULL AND indicator_name IS NOT NULL
GROUP BY indicator_code HAVING COUNT(DISTINCT indicator_name) >= 2
