-- Domains only in the site list, or only among positive request rows of 2024-01-01..2024-02-29.
WITH registry AS (
    SELECT CASE WHEN json_type(item, '$.domain') = 'VARCHAR'
                THEN json_extract_string(item, '$.domain') END AS domain
    FROM (
        SELECT unnest(CAST(CAST(body AS JSON) AS JSON[])) AS item
        FROM registry_pages
        WHERE json_valid(body) AND json_type(body) = 'ARRAY'
    ) items
),
r AS (SELECT DISTINCT domain FROM registry WHERE domain IS NOT NULL),
q AS (
    SELECT DISTINCT domain FROM request_counts
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND requests > 0 AND domain IS NOT NULL
)
SELECT domain, 'registry_only' AS side FROM r WHERE domain NOT IN (SELECT domain FROM q)
UNION ALL
SELECT domain, 'requests_only' AS side FROM q WHERE domain NOT IN (SELECT domain FROM r)
