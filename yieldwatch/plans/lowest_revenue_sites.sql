-- The ten sites with the lowest whole-day revenue dated 2024-01-15, among those at most 1.0.
WITH revenue AS (
    SELECT site_id, sum(revenue_micros) / 1000000.0 AS revenue
    FROM revenue_snapshots
    WHERE date = DATE '2024-01-15'
    GROUP BY site_id
    HAVING sum(revenue_micros) / 1000000.0 <= 1.0
)
SELECT CAST(rank AS INTEGER) AS rank, site_id, revenue
FROM (SELECT row_number() OVER (ORDER BY revenue, site_id) AS rank, site_id, revenue FROM revenue) ranked
WHERE rank <= 10
