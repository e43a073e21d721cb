-- Connected components of the site-domain graph (domains not null, not empty); the group
-- id is the smallest site id of the component.
WITH RECURSIVE edges AS (
    SELECT DISTINCT site_id, domain FROM (
        SELECT site_id, domain FROM revenue_snapshots
        UNION ALL
        SELECT site_id, domain FROM request_counts
    ) e
    WHERE domain IS NOT NULL AND domain <> ''
),
links AS (
    SELECT DISTINCT a.site_id AS src, b.site_id AS dst
    FROM edges a JOIN edges b ON a.domain = b.domain
),
reach(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
),
groups AS (
    SELECT src AS site_id, min(dst) AS group_id FROM reach GROUP BY src
)
SELECT g.site_id, g.group_id,
       (SELECT count(*) FROM groups x WHERE x.group_id = g.group_id) AS n_sites,
       (SELECT count(DISTINCT e.domain) FROM edges e JOIN groups y ON y.site_id = e.site_id
        WHERE y.group_id = g.group_id) AS n_domains
FROM groups g
