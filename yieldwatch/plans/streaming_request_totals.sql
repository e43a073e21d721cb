-- Final state of the streamed request totals: positive requests per site, date and domain
-- over every row of the table.
SELECT site_id, date, domain, CAST(sum(requests) AS BIGINT) AS total_requests
FROM request_counts
WHERE requests > 0
GROUP BY site_id, date, domain
