-- One-row summary of per-pair positive request totals, 2024-01-01..2024-02-29.
WITH pairs AS (
    SELECT site_id, domain, sum(requests) AS total_requests
    FROM request_counts
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND requests > 0
    GROUP BY site_id, domain
)
SELECT count(*) AS n_rows,
       count(DISTINCT site_id) AS n_sites,
       count(DISTINCT domain) AS n_domains,
       CAST(coalesce(sum(total_requests), 0) AS BIGINT) AS total_requests,
       CAST(coalesce(sum(total_requests), 0) AS DOUBLE) / nullif(count(*), 0) AS avg_requests_per_row
FROM pairs
