-- Canonical name of each distinct country name (longest prefix rule).
WITH names AS (SELECT DISTINCT country_name FROM indicator_raw WHERE country_name IS NOT NULL),
m AS (
    SELECT n.country_name, arg_max(r.canonical_name, length(r.prefix)) AS canonical
    FROM names n JOIN name_rules r ON starts_with(n.country_name, r.prefix)
    GROUP BY n.country_name
)
SELECT n.country_name, coalesce(m.canonical, n.country_name) AS canonical
FROM names n LEFT JOIN m USING (country_name)
