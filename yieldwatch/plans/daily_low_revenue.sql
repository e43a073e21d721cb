-- Sites whose revenue summed over every row dated 2024-01-15 is at most 1.0.
SELECT site_id, sum(revenue_micros) / 1000000.0 AS revenue
FROM revenue_snapshots
WHERE date = DATE '2024-01-15'
GROUP BY site_id
HAVING sum(revenue_micros) / 1000000.0 <= 1.0
