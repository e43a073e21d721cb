-- Cost snapshots of 2024-01-01..2024-02-29 at which a site had spent while the revenue known by then was at most 1.
WITH spent AS (
    SELECT site_id, CAST(timezone('America/Sao_Paulo', "timestamp") AS DATE) AS day,
           date_trunc('second', "timestamp") AS instant, coalesce(sum(cost), 0.0) AS cost
    FROM cost_snapshots
    WHERE site_id <> 0
    GROUP BY ALL
),
earned AS (
    SELECT site_id, date, date_trunc('second', "timestamp") AS instant,
           coalesce(sum(revenue_micros) / 1000000.0, 0.0) AS revenue
    FROM revenue_snapshots
    GROUP BY ALL
)
SELECT s.day AS report_date, s.site_id, s.instant AS snapshot_at, s.cost,
       coalesce(e.revenue, 0.0) AS revenue, e.instant AS revenue_at
FROM spent s
LEFT JOIN earned e ON e.site_id = s.site_id AND e.date = s.day
 AND e.instant = (SELECT max(k.instant) FROM earned k
                  WHERE k.site_id = s.site_id AND k.date = s.day AND k.instant <= s.instant)
WHERE s.day BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND s.cost > 0 AND coalesce(e.revenue, 0.0) <= 1.0
