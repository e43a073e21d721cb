-- Per site and ad unit: revenue in the site's latest revenue snapshot dated 2024-01-15 and
-- its share of the site's snapshot revenue.
WITH rows_of_day AS (
    SELECT site_id, ad_unit, revenue_micros, date_trunc('second', "timestamp") AS instant
    FROM revenue_snapshots
    WHERE date = DATE '2024-01-15'
),
per_unit AS (
    SELECT r.site_id, r.ad_unit, sum(r.revenue_micros) AS micros
    FROM rows_of_day r
    JOIN (SELECT site_id, max(instant) AS instant FROM rows_of_day GROUP BY site_id) m
      ON m.site_id = r.site_id AND m.instant = r.instant
    GROUP BY r.site_id, r.ad_unit
)
SELECT site_id, ad_unit, micros / 1000000.0 AS revenue,
       CASE WHEN sum(micros) OVER (PARTITION BY site_id) <> 0
            THEN (micros / 1000000.0) / (sum(micros) OVER (PARTITION BY site_id) / 1000000.0) END AS share
FROM per_unit
