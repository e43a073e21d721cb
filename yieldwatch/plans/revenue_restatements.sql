-- Site-days whose latest revenue snapshot was taken after the stored date ended (UTC), with
-- the revenue of the last snapshot taken on the date itself and of the restatement.
WITH totals AS (
    SELECT site_id, date, date_trunc('second', "timestamp") AS instant, sum(revenue_micros) AS micros
    FROM revenue_snapshots
    GROUP BY site_id, date, date_trunc('second', "timestamp")
),
ranked AS (
    SELECT *, CAST(timezone('UTC', instant) AS DATE) > date AS late,
           row_number() OVER (PARTITION BY site_id, date ORDER BY instant DESC) AS rn
    FROM totals
),
before AS (
    SELECT site_id, date, max_by(micros, instant) AS micros
    FROM ranked WHERE NOT late
    GROUP BY site_id, date
)
SELECT r.site_id, r.date, r.instant AS restated_at,
       b.micros / 1000000.0 AS revenue_before,
       r.micros / 1000000.0 AS revenue_after,
       r.micros / 1000000.0 - b.micros / 1000000.0 AS change
FROM ranked r
LEFT JOIN before b ON b.site_id = r.site_id AND b.date = r.date
WHERE r.rn = 1 AND r.late
