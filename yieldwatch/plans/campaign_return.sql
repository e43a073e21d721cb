-- Per local day of 2024-01-01..2024-02-29 and campaign with cost: its part of its site's revenue by paid clicks
-- (by cost where none of the site's campaigns has clicks), and revenue per cost.
WITH cost_rows AS (
    SELECT site_id, campaign_id, cost, date_trunc('second', "timestamp") AS instant,
           CAST(timezone('America/Sao_Paulo', "timestamp") AS DATE) AS day
    FROM cost_snapshots
),
spent AS (
    SELECT c.site_id, c.day, c.campaign_id, sum(c.cost) AS cost
    FROM cost_rows c
    WHERE c.instant = (SELECT max(m.instant) FROM cost_rows m WHERE m.site_id = c.site_id AND m.day = c.day)
      AND c.day BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND c.site_id <> 0
    GROUP BY c.site_id, c.day, c.campaign_id
    HAVING sum(c.cost) > 0
),
revenue_rows AS (
    SELECT site_id, date, revenue_micros, date_trunc('second', "timestamp") AS instant,
           max(date_trunc('second', "timestamp")) OVER (PARTITION BY site_id, date) AS latest
    FROM revenue_snapshots
),
earned AS (
    SELECT site_id, date, coalesce(sum(revenue_micros) / 1000000.0, 0.0) AS revenue
    FROM revenue_rows WHERE instant = latest
    GROUP BY site_id, date
),
clicked AS (
    SELECT site_id, campaign_id, date, greatest(coalesce(sum(clicks), 0), 0) AS clicks, max(campaign_name) AS campaign_name
    FROM campaign_stats
    GROUP BY site_id, campaign_id, date
),
weighed AS (
    SELECT s.day AS date, s.site_id, s.campaign_id, k.campaign_name, s.cost,
           CAST(coalesce(k.clicks, 0) AS BIGINT) AS clicks, coalesce(e.revenue, 0.0) AS site_revenue
    FROM spent s
    LEFT JOIN clicked k ON k.site_id = s.site_id AND k.campaign_id = s.campaign_id AND k.date = s.day
    LEFT JOIN earned e ON e.site_id = s.site_id AND e.date = s.day
),
parts AS (
    SELECT date, site_id, campaign_id, campaign_name, cost, clicks,
           site_revenue * CASE WHEN sum(clicks) OVER site_day > 0 THEN clicks / sum(clicks) OVER site_day
                               ELSE cost / sum(cost) OVER site_day END AS revenue
    FROM weighed
    WINDOW site_day AS (PARTITION BY site_id, date)
)
SELECT *, revenue / cost AS return_ratio
FROM parts
ORDER BY date, return_ratio DESC, site_id, campaign_id
