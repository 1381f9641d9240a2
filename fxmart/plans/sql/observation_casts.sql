-- Integer reading of each distinct year text.
SELECT year_text, CASE WHEN regexp_full_match(regexp_replace(year_text, '^\s+|\s+$', '', 'g'), '[+-]?\d+') THEN try_cast(regexp_replace(year_text, '^\s+|\s+$', '', 'g') AS INTEGER) END AS year
FROM (SELECT DISTINCT year AS year_text FROM indicator_raw WHERE year IS NOT NULL)
