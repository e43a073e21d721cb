-- The campaigns of each low-revenue alert site of local day 2024-01-15: the campaign's cost
-- in the site's latest cost snapshot, its share, and the site's rounded alert figures.
WITH cost_rows AS (
    SELECT site_id, cost, date_trunc('second', "timestamp") AS instant
    FROM cost_snapshots
    WHERE CAST(timezone('America/Sao_Paulo', "timestamp") AS DATE) = DATE '2024-01-15'
),
cost_latest AS (
    SELECT c.site_id, sum(c.cost) AS cost
    FROM cost_rows c
    JOIN (SELECT site_id, max(instant) AS instant FROM cost_rows GROUP BY site_id) m
      ON c.site_id = m.site_id AND c.instant = m.instant
    GROUP BY c.site_id
    HAVING sum(c.cost) > 0
),
rev_rows AS (
    SELECT site_id, domain, revenue_micros, date_trunc('second', "timestamp") AS instant
    FROM revenue_snapshots
    WHERE date = DATE '2024-01-15'
),
rev_latest AS (
    SELECT r.site_id, sum(r.revenue_micros) / 1000000.0 AS revenue, max(r.domain) AS domain
    FROM rev_rows r
    JOIN (SELECT site_id, max(instant) AS instant FROM rev_rows GROUP BY site_id) m
      ON r.site_id = m.site_id AND r.instant = m.instant
    GROUP BY r.site_id
),
recent AS (
    SELECT site_id, domain
    FROM (
        SELECT site_id, domain,
               row_number() OVER (PARTITION BY site_id ORDER BY instant DESC, domain DESC) AS rn
        FROM rev_rows
        WHERE domain IS NOT NULL
    ) ranked
    WHERE rn = 1
),
alert AS (
    SELECT c.site_id,
           coalesce(r.domain, d.domain, 'unknown') AS domain,
           c.cost,
           coalesce(r.revenue, 0.0) AS revenue
    FROM cost_latest c
    LEFT JOIN rev_latest r ON r.site_id = c.site_id
    LEFT JOIN recent d ON d.site_id = c.site_id
    WHERE coalesce(r.revenue, 0.0) <= 1.0 AND c.site_id <> 0
),
campaign_rows AS (
    SELECT site_id, campaign_id, cost, date_trunc('second', "timestamp") AS instant
    FROM cost_snapshots
    WHERE CAST(timezone('America/Sao_Paulo', "timestamp") AS DATE) = DATE '2024-01-15'
),
campaigns AS (
    SELECT c.site_id, c.campaign_id, sum(c.cost) AS cost
    FROM campaign_rows c
    JOIN (SELECT site_id, max(instant) AS instant FROM campaign_rows GROUP BY site_id) m
      ON m.site_id = c.site_id AND m.instant = c.instant
    GROUP BY c.site_id, c.campaign_id
)
SELECT a.site_id, a.domain, k.campaign_id, k.cost,
       CASE WHEN sum(k.cost) OVER (PARTITION BY k.site_id) <> 0
            THEN k.cost / sum(k.cost) OVER (PARTITION BY k.site_id) END AS share,
       round_even(a.cost * 100, 0) / 100 AS alert_cost,
       round_even(a.revenue * 1000000, 0) / 1000000 AS alert_revenue
FROM alert a
JOIN campaigns k ON k.site_id = a.site_id
