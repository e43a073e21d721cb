-- The ten sites with the most positive requests over all domains, 2024-01-01..2024-02-29.
WITH sites AS (
    SELECT site_id, CAST(sum(requests) AS BIGINT) AS total_requests
    FROM request_counts
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND requests > 0
    GROUP BY site_id
)
SELECT CAST(rank AS INTEGER) AS rank, site_id, total_requests
FROM (SELECT row_number() OVER (ORDER BY total_requests DESC, site_id) AS rank, * FROM sites) ranked
WHERE rank <= 10
