-- Every (site_id, domain) with a non-null domain in revenue or request rows: first and
-- last stored date, distinct dates per table, and whether the site list has the domain.
WITH registry AS (
    SELECT CASE WHEN json_type(item, '$.domain') = 'VARCHAR'
                THEN json_extract_string(item, '$.domain') END AS domain
    FROM (
        SELECT unnest(CAST(CAST(body AS JSON) AS JSON[])) AS item
        FROM registry_pages
        WHERE json_valid(body) AND json_type(body) = 'ARRAY'
    ) items
),
days AS (
    SELECT DISTINCT site_id, domain, date, 'revenue' AS source FROM revenue_snapshots WHERE domain IS NOT NULL
    UNION
    SELECT DISTINCT site_id, domain, date, 'requests' AS source FROM request_counts WHERE domain IS NOT NULL
)
SELECT site_id, domain, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE source = 'revenue') AS revenue_days,
       count(*) FILTER (WHERE source = 'requests') AS request_days,
       domain IN (SELECT domain FROM registry WHERE domain IS NOT NULL) AS registered
FROM days
GROUP BY site_id, domain
