-- The ten site and domain pairs with the most positive requests, 2024-01-01..2024-02-29.
WITH pairs AS (
    SELECT site_id, domain, CAST(sum(requests) AS BIGINT) AS total_requests,
           count(DISTINCT date) AS days_with_data
    FROM request_counts
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND requests > 0
    GROUP BY site_id, domain
)
SELECT CAST(rank AS INTEGER) AS rank, site_id, domain, total_requests, days_with_data
FROM (
    SELECT row_number() OVER (ORDER BY total_requests DESC, site_id, domain NULLS LAST) AS rank, *
    FROM pairs
) ranked
WHERE rank <= 10
