-- Low-revenue alert of every local day 2024-01-01..2024-02-29, with its report date.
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
    HAVING sum(c.cost) > 0
),
rev_rows AS (
    SELECT site_id, date AS day, domain, revenue_micros, date_trunc('second', "timestamp") AS instant
    FROM revenue_snapshots
),
rev_latest AS (
    SELECT r.site_id, r.day, sum(r.revenue_micros) / 1000000.0 AS revenue, max(r.domain) AS domain
    FROM rev_rows r
    JOIN (SELECT site_id, day, max(instant) AS instant FROM rev_rows GROUP BY site_id, day) m
      ON r.site_id = m.site_id AND r.day = m.day AND r.instant = m.instant
    GROUP BY r.site_id, r.day
),
recent AS (
    SELECT site_id, day, domain
    FROM (
        SELECT site_id, day, domain,
               row_number() OVER (PARTITION BY site_id, day ORDER BY instant DESC, domain DESC) AS rn
        FROM rev_rows
        WHERE domain IS NOT NULL
    ) ranked
    WHERE rn = 1
),
alert AS (
    SELECT c.day AS report_date, c.site_id,
           coalesce(r.domain, d.domain, 'unknown') AS domain,
           c.cost,
           coalesce(r.revenue, 0.0) AS revenue
    FROM cost_latest c
    LEFT JOIN rev_latest r ON r.site_id = c.site_id AND r.day = c.day
    LEFT JOIN recent d ON d.site_id = c.site_id AND d.day = c.day
    WHERE coalesce(r.revenue, 0.0) <= 1.0 AND c.site_id <> 0
)
SELECT report_date, site_id, domain,
       round_even(cost * 100, 0) / 100 AS cost,
       round_even(revenue * 1000000, 0) / 1000000 AS revenue
FROM alert
