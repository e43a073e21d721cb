-- Domains (not null, not empty) used by at least two distinct sites across revenue and
-- request rows, with the ascending list of those sites.
WITH edges AS (
    SELECT DISTINCT site_id, domain FROM (
        SELECT site_id, domain FROM revenue_snapshots
        UNION ALL
        SELECT site_id, domain FROM request_counts
    ) e
    WHERE domain IS NOT NULL AND domain <> ''
)
SELECT domain, count(*) AS n_sites, list_sort(list(site_id)) AS site_ids
FROM edges
GROUP BY domain
HAVING count(*) >= 2
