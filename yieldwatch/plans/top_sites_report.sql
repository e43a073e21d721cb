-- Daily request detail, all domains, of the sites behind the ten largest site and
-- domain pairs of 2024-01-01..2024-02-29.
WITH daily AS (
    SELECT site_id, date, domain, CAST(sum(requests) AS BIGINT) AS total_requests
    FROM request_counts
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND requests > 0
    GROUP BY site_id, date, domain
),
pairs AS (
    SELECT site_id, domain, sum(total_requests) AS total_requests FROM daily GROUP BY site_id, domain
),
top_pairs AS (
    SELECT site_id FROM pairs ORDER BY total_requests DESC, site_id, domain NULLS LAST LIMIT 10
)
SELECT * FROM daily WHERE site_id IN (SELECT site_id FROM top_pairs)
