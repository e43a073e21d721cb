-- Daily request detail of every site, 2024-01-01..2024-02-29, in report order.
SELECT site_id, date, domain, CAST(sum(requests) AS BIGINT) AS total_requests
FROM request_counts
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND requests > 0
GROUP BY site_id, date, domain
ORDER BY total_requests DESC, site_id, date, domain NULLS LAST
