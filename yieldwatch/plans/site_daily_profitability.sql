-- Latest-snapshot cost (local day) and revenue (stored date) per site and day of
-- 2024-01-01..2024-02-29; a missing side is 0; margin = revenue - cost.
WITH cost_rows AS (
    SELECT site_id, cost, date_trunc('second', "timestamp") AS instant,
           CAST(timezone('America/Sao_Paulo', "timestamp") AS DATE) AS day
    FROM cost_snapshots
),
cost_latest AS (
    SELECT c.site_id, c.day, sum(c.cost) AS cost
    FROM cost_rows c
    JOIN (SELECT site_id, day, max(instant) AS instant FROM cost_rows GROUP BY site_id, day) m
      ON c.site_id = m.site_id AND c.day = m.day AND c.instant = m.instant
    WHERE c.day BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
    GROUP BY c.site_id, c.day
),
rev_rows AS (
    SELECT site_id, date AS day, revenue_micros, date_trunc('second', "timestamp") AS instant
    FROM revenue_snapshots
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
),
rev_latest AS (
    SELECT r.site_id, r.day, sum(r.revenue_micros) / 1000000.0 AS revenue
    FROM rev_rows r
    JOIN (SELECT site_id, day, max(instant) AS instant FROM rev_rows GROUP BY site_id, day) m
      ON r.site_id = m.site_id AND r.day = m.day AND r.instant = m.instant
    GROUP BY r.site_id, r.day
)
SELECT coalesce(c.site_id, r.site_id) AS site_id,
       coalesce(c.day, r.day) AS date,
       coalesce(c.cost, 0.0) AS cost,
       coalesce(r.revenue, 0.0) AS revenue,
       coalesce(r.revenue, 0.0) - coalesce(c.cost, 0.0) AS margin
FROM cost_latest c
FULL OUTER JOIN rev_latest r ON r.site_id = c.site_id AND r.day = c.day
