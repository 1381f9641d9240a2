-- Distinct indicator code and name pairs.
SELECT DISTINCT indicator_code, indicator_name FROM indicator_raw
