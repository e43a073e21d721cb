-- Site-days with revenue rows whose UTC timestamp date is after the stored date, and
-- whether the latest instant of the site-day is such a late row.
SELECT site_id,
       date,
       count(*) FILTER (WHERE CAST(timezone('UTC', "timestamp") AS DATE) > date) AS late_rows,
       min("timestamp") FILTER (WHERE CAST(timezone('UTC', "timestamp") AS DATE) > date) AS first_late_ts,
       CAST(timezone('UTC', max(date_trunc('second', "timestamp"))) AS DATE) > date AS latest_is_late
FROM revenue_snapshots
GROUP BY site_id, date
HAVING count(*) FILTER (WHERE CAST(timezone('UTC', "timestamp") AS DATE) > date) > 0
