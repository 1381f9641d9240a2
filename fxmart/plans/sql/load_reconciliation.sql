-- Expected, loaded, missing and extra years per (country, indicator).
WITH pages AS (
    SELECT *, json_valid(body) AS ok,
           coalesce(CASE WHEN json_valid(body) THEN
                        CASE WHEN json_type(body, '$[1]') = 'ARRAY' THEN json_array_length(body, '$[1]') > 0 END END, false) AS contributes
    FROM indicator_payloads
), reasons AS (
    SELECT *, CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'status'
                   WHEN NOT ok THEN 'malformed'
                   WHEN NOT contributes THEN 'empty' END AS reason
    FROM pages
), obs AS (
    SELECT p.payload_id, p.country_request, p.fetched_at, CAST(i AS INTEGER) AS obs_index,
           json_extract(p.body, '$[1][' || i || ']') AS o
    FROM pages p, range(CAST(CASE WHEN p.contributes THEN json_array_length(p.body, '$[1]') ELSE 0 END AS BIGINT)) t(i)
), flat AS (
    SELECT payload_id, country_request, fetched_at, obs_index,
           nullif(json_extract_string(o, '$.countryiso3code'), '') AS country_code,
           nullif(json_extract_string(o, '$.country.value'), '') AS country_name,
           nullif(json_extract_string(o, '$.indicator.id'), '') AS indicator_code,
           nullif(json_extract_string(o, '$.indicator.value'), '') AS indicator_name,
           nullif(json_extract_string(o, '$.date'), '') AS year,
           TRY_CAST(json_extract_string(o, '$.value') AS DOUBLE) AS value
    FROM obs
), expected AS (
    SELECT DISTINCT country_code, indicator_code, CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?\d+') THEN try_cast(regexp_replace(year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS y FROM flat
    WHERE value IS NOT NULL AND country_code IS NOT NULL AND country_code <> '' AND indicator_code IS NOT NULL
      AND CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?\d+') THEN try_cast(regexp_replace(year, '^\s+|\s+$', '', 'g') AS INTEGER) END IS NOT NULL
), loaded AS (
    SELECT DISTINCT country_code, indicator_code, CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?\d+') THEN try_cast(regexp_replace(year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS y FROM indicator_raw
    WHERE country_code IS NOT NULL AND country_code <> '' AND indicator_code IS NOT NULL
      AND CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?\d+') THEN try_cast(regexp_replace(year, '^\s+|\s+$', '', 'g') AS INTEGER) END IS NOT NULL
), j AS (
    SELECT coalesce(e.country_code, l.country_code) AS country_code, coalesce(e.indicator_code, l.indicator_code) AS indicator_code,
           e.y IS NOT NULL AS in_e, l.y IS NOT NULL AS in_l
    FROM expected e FULL OUTER JOIN loaded l
      ON e.country_code = l.country_code AND e.indicator_code = l.indicator_code AND e.y = l.y
)
SELECT country_code, indicator_code,
       COUNT(*) FILTER (WHERE in_e) AS expected, COUNT(*) FILTER (WHERE in_l) AS loaded,
       COUNT(*) FILTER (WHERE in_e AND NOT in_l) AS missing, COUNT(*) FILTER (WHERE in_l AND NOT in_e) AS extra
FROM j GROUP BY 1, 2
