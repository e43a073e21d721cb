-- Whole-day cost per site on local day 2024-01-15, every snapshot summed; positive only.
SELECT site_id, sum(cost) AS cost
FROM cost_snapshots
WHERE CAST(timezone('America/Sao_Paulo', "timestamp") AS DATE) = DATE '2024-01-15'
GROUP BY site_id
HAVING sum(cost) > 0
