-- Every revenue row dated 2024-01-15 at its site's latest instant, ties and repeats kept.
WITH rows_of_day AS (
    SELECT *, date_trunc('second', "timestamp") AS instant
    FROM revenue_snapshots
    WHERE date = DATE '2024-01-15'
)
SELECT r.site_id, r.domain, r."timestamp", r.date, r.ad_unit, r.revenue_micros
FROM rows_of_day r
JOIN (SELECT site_id, max(instant) AS instant FROM rows_of_day GROUP BY site_id) m
  ON r.site_id = m.site_id AND r.instant = m.instant
