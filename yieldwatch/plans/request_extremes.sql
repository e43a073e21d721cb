-- Largest and smallest daily detail totals with their domains (ties: smallest non-null
-- domain), 2024-01-01..2024-02-29.
WITH daily AS (
    SELECT site_id, date, domain, CAST(sum(requests) AS BIGINT) AS total_requests
    FROM request_counts
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND requests > 0
    GROUP BY site_id, date, domain
),
hi AS (
    SELECT total_requests, domain FROM daily
    ORDER BY total_requests DESC, domain IS NULL, domain LIMIT 1
),
lo AS (
    SELECT total_requests, domain FROM daily
    ORDER BY total_requests, domain IS NULL, domain LIMIT 1
)
SELECT (SELECT total_requests FROM hi) AS max_requests,
       (SELECT domain FROM hi) AS max_domain,
       (SELECT total_requests FROM lo) AS min_requests,
       (SELECT domain FROM lo) AS min_domain
