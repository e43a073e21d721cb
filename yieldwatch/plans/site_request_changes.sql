-- Site-days of 2024-01-01..2024-02-29 whose positive ad requests started (rows that day, none the
-- calendar day before) or stopped (rows the day before, none that day).
WITH daily AS (
    SELECT site_id, date, sum(requests) AS total_requests
    FROM request_counts
    WHERE date BETWEEN DATE '2023-12-31' AND DATE '2024-02-29' AND requests > 0
    GROUP BY site_id, date
)
SELECT t.site_id, t.date, 'started' AS change,
       CAST(NULL AS BIGINT) AS requests_before, CAST(t.total_requests AS BIGINT) AS requests_after
FROM daily t
LEFT JOIN daily y ON y.site_id = t.site_id AND y.date = t.date - 1
WHERE t.date >= DATE '2024-01-01' AND y.site_id IS NULL
UNION ALL
SELECT y.site_id, y.date + 1 AS date, 'stopped' AS change,
       CAST(y.total_requests AS BIGINT) AS requests_before, CAST(NULL AS BIGINT) AS requests_after
FROM daily y
LEFT JOIN daily t ON t.site_id = y.site_id AND t.date = y.date + 1
WHERE y.date < DATE '2024-02-29' AND t.site_id IS NULL
