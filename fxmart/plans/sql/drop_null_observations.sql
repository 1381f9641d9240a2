-- Flattened observations with a value.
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
)
SELECT payload_id, obs_index, country_code, country_name, indicator_code, indicator_name, year, value FROM flat WHERE value IS NOT NULL
