-- Latest-snapshot revenue per thousand positive requests per site and day,
-- 2024-01-01..2024-02-29.
WITH req AS (
    SELECT site_id, date, CAST(sum(requests) AS BIGINT) AS total_requests
    FROM request_counts
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND requests > 0
    GROUP BY site_id, date
),
rev_rows AS (
    SELECT site_id, date, revenue_micros, date_trunc('second', "timestamp") AS instant
    FROM revenue_snapshots
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
),
rev AS (
    SELECT r.site_id, r.date, sum(r.revenue_micros) / 1000000.0 AS revenue
    FROM rev_rows r
    JOIN (SELECT site_id, date, max(instant) AS instant FROM rev_rows GROUP BY site_id, date) m
      ON r.site_id = m.site_id AND r.date = m.date AND r.instant = m.instant
    GROUP BY r.site_id, r.date
)
SELECT q.site_id, q.date, q.total_requests, r.revenue,
       r.revenue * 1000.0 / q.total_requests AS revenue_per_1000
FROM req q
LEFT JOIN rev r ON r.site_id = q.site_id AND r.date = q.date
