-- Positive cost of each site's latest cost snapshot on local day 2024-01-15.
WITH cost_rows AS (
    SELECT site_id, cost, date_trunc('second', "timestamp") AS instant
    FROM cost_snapshots
    WHERE CAST(timezone('America/Sao_Paulo', "timestamp") AS DATE) = DATE '2024-01-15'
)
SELECT c.site_id, sum(c.cost) / 1.0 AS cost
FROM cost_rows c
JOIN (SELECT site_id, max(instant) AS instant FROM cost_rows GROUP BY site_id) m
  ON c.site_id = m.site_id AND c.instant = m.instant
GROUP BY c.site_id
HAVING sum(c.cost) > 0
