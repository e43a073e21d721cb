-- Instant (cut to seconds) of each site's last revenue snapshot dated 2024-01-15.
SELECT site_id, max(date_trunc('second', "timestamp")) AS latest_ts
FROM revenue_snapshots
WHERE date = DATE '2024-01-15'
GROUP BY site_id
