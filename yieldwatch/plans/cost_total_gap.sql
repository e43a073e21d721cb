-- Per site on local day 2024-01-15: cost at the latest instant against the sum of all
-- cost rows, with the number of distinct instants and of rows.
WITH cost_rows AS (
    SELECT site_id, cost, date_trunc('second', "timestamp") AS instant
    FROM cost_snapshots
    WHERE CAST(timezone('America/Sao_Paulo', "timestamp") AS DATE) = DATE '2024-01-15'
),
latest AS (
    SELECT c.site_id, sum(c.cost) AS latest_cost
    FROM cost_rows c
    JOIN (SELECT site_id, max(instant) AS instant FROM cost_rows GROUP BY site_id) m
      ON c.site_id = m.site_id AND c.instant = m.instant
    GROUP BY c.site_id
)
SELECT a.site_id, l.latest_cost, a.all_rows_cost, a.n_snapshots, a.n_rows
FROM (
    SELECT site_id, sum(cost) AS all_rows_cost, count(DISTINCT instant) AS n_snapshots, count(*) AS n_rows
    FROM cost_rows
    GROUP BY site_id
) a
JOIN latest l ON l.site_id = a.site_id
