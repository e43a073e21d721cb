-- Per site, campaign and local day of 2024-01-01..2024-02-29: the campaign's cost in the
-- site's latest cost snapshot of the day, and its share of the site's snapshot cost.
WITH cost_rows AS (
    SELECT site_id, campaign_id, cost, date_trunc('second', "timestamp") AS instant,
           CAST(timezone('America/Sao_Paulo', "timestamp") AS DATE) AS day
    FROM cost_snapshots
),
latest AS (
    SELECT site_id, day, max(instant) AS instant FROM cost_rows GROUP BY site_id, day
),
per_campaign AS (
    SELECT c.site_id, c.day, c.campaign_id, sum(c.cost) AS cost
    FROM cost_rows c
    JOIN latest m ON m.site_id = c.site_id AND m.day = c.day AND m.instant = c.instant
    WHERE c.day BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
    GROUP BY c.site_id, c.day, c.campaign_id
)
SELECT site_id, day AS date, campaign_id, cost,
       CASE WHEN sum(cost) OVER (PARTITION BY site_id, day) <> 0
            THEN cost / sum(cost) OVER (PARTITION BY site_id, day) END AS share
FROM per_campaign
