-- Revenue and greatest domain of each site's latest revenue snapshot dated 2024-01-15.
WITH rev_rows AS (
    SELECT site_id, domain, revenue_micros, date_trunc('second', "timestamp") AS instant
    FROM revenue_snapshots
    WHERE date = DATE '2024-01-15'
)
SELECT r.site_id, max(r.domain) AS domain, sum(r.revenue_micros) / 1000000.0 AS revenue
FROM rev_rows r
JOIN (SELECT site_id, max(instant) AS instant FROM rev_rows GROUP BY site_id) m
  ON r.site_id = m.site_id AND r.instant = m.instant
GROUP BY r.site_id
