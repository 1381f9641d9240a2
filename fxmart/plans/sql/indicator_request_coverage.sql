-- Landed and usable pages of every default request.
WITH grid AS (
    SELECT DISTINCT l.country_code, c.indicator_code
    FROM currency_lookup l CROSS JOIN (SELECT indicator_code FROM indicator_catalog WHERE active) c
), counts AS (
    SELECT country_request, indicator_request, COUNT(*) AS landed,
           COUNT(*) FILTER (WHERE coalesce(CASE WHEN json_valid(body) THEN
               CASE WHEN json_type(body, '$[1]') = 'ARRAY' THEN json_array_length(body, '$[1]') > 0 END END, false)) AS usable
    FROM indicator_payloads GROUP BY 1, 2
)
SELECT g.country_code, g.indicator_code, coalesce(c.landed, 0) AS pages_landed, coalesce(c.usable, 0) AS pages_usable,
       coalesce(c.usable, 0) > 0 AS has_rows
FROM grid g LEFT JOIN counts c ON c.country_request = g.country_code AND c.indicator_request = g.indicator_code
