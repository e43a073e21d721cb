-- Requests per site over all domains, labelled with the domain of its largest daily
-- detail row (ties: smallest non-null domain), 2024-01-01..2024-02-29.
WITH daily AS (
    SELECT site_id, date, domain, sum(requests) AS total_requests
    FROM request_counts
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND requests > 0
    GROUP BY site_id, date, domain
),
labels AS (
    SELECT site_id, domain
    FROM (
        SELECT site_id, domain,
               row_number() OVER (PARTITION BY site_id
                                  ORDER BY total_requests DESC, domain IS NULL, domain) AS rn
        FROM daily
    ) ranked
    WHERE rn = 1
)
SELECT d.site_id, l.domain, CAST(sum(d.total_requests) AS BIGINT) AS total_requests
FROM daily d
JOIN labels l ON l.site_id = d.site_id
GROUP BY d.site_id, l.domain
