-- The ten costliest sites of local day 2024-01-15 (all cost rows summed) that have
-- no revenue row dated 2024-01-15.
WITH cost AS (
    SELECT site_id, sum(cost) AS cost
    FROM cost_snapshots
    WHERE CAST(timezone('America/Sao_Paulo', "timestamp") AS DATE) = DATE '2024-01-15'
    GROUP BY site_id
    HAVING sum(cost) > 0
)
SELECT CAST(rank AS INTEGER) AS rank, site_id, cost
FROM (
    SELECT row_number() OVER (ORDER BY cost DESC, site_id) AS rank, site_id, cost
    FROM cost
    WHERE site_id NOT IN (SELECT site_id FROM revenue_snapshots WHERE date = DATE '2024-01-15')
) ranked
WHERE rank <= 10
