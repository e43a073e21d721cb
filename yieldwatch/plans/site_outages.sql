-- Unbroken runs of a live site's days without revenue rows, or without positive ad requests, with their cost.
WITH cost_rows AS (
    SELECT site_id, cost, date_trunc('second', "timestamp") AS instant,
           CAST(timezone('America/Sao_Paulo', "timestamp") AS DATE) AS day
    FROM cost_snapshots
),
daily_cost AS (
    SELECT c.site_id, c.day, sum(c.cost) AS cost
    FROM cost_rows c
    JOIN (SELECT site_id, day, max(instant) AS instant FROM cost_rows GROUP BY site_id, day) m
      ON m.site_id = c.site_id AND m.day = c.day AND m.instant = c.instant
    GROUP BY c.site_id, c.day
),
seen AS (
    SELECT site_id, day FROM cost_rows
    UNION ALL SELECT site_id, date FROM revenue_snapshots
    UNION ALL SELECT site_id, date FROM request_counts
),
live AS (
    SELECT site_id, CAST(unnest(range(CAST(min(day) AS TIMESTAMP), CAST(max(day) + 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM seen WHERE site_id <> 0
    GROUP BY site_id
),
missing AS (
    SELECT site_id, day, 'revenue' AS missing FROM live
    WHERE (site_id, day) NOT IN (SELECT (site_id, date) FROM revenue_snapshots)
    UNION ALL
    SELECT site_id, day, 'requests' FROM live
    WHERE (site_id, day) NOT IN (SELECT (site_id, date) FROM request_counts WHERE requests > 0)
),
numbered AS (
    SELECT m.*, c.cost, m.day - CAST(row_number() OVER (PARTITION BY m.site_id, m.missing ORDER BY m.day) AS INTEGER) AS run
    FROM missing m
    LEFT JOIN daily_cost c ON c.site_id = m.site_id AND c.day = m.day
)
SELECT site_id, missing, min(day) AS start_date, max(day) AS end_date, count(*) AS n_days,
       coalesce(sum(cost), 0.0) AS cost, max(day) = (SELECT max(day) FROM seen) AS ongoing
FROM numbered
GROUP BY site_id, missing, run
