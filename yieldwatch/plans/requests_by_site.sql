-- Positive ad requests and distinct days per site and domain, 2024-01-01..2024-02-29.
SELECT site_id, domain, CAST(sum(requests) AS BIGINT) AS total_requests,
       count(DISTINCT date) AS days_with_data
FROM request_counts
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND requests > 0
GROUP BY site_id, domain
