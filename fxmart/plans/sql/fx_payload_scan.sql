-- Usable rates documents: integer timestamp and a map of decimal rates.
WITH good AS (
    SELECT payload_id, run_date, fetched_at, body FROM fx_payloads
    WHERE http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT' END, false)
), entries AS (
    SELECT payload_id, unnest(json_keys(body, '$.rates')) AS k, body FROM good
), maps AS (
    SELECT payload_id,
           map_from_entries(list(struct_pack(k := k, v := TRY_CAST(json_extract_string(body, '$.rates."' || k || '"') AS DECIMAL(38,18))))) AS rates
    FROM entries GROUP BY payload_id
)
SELECT g.payload_id, g.run_date, g.fetched_at, TRY_CAST(json_extract_string(g.body, '$.timestamp') AS BIGINT) AS ts,
       coalesce(m.rates, MAP {}) AS rates
FROM good g LEFT JOIN maps m USING (payload_id)
