-- Distinct sites with at least one revenue row dated 2024-01-15.
SELECT DISTINCT site_id
FROM revenue_snapshots
WHERE date = DATE '2024-01-15'
