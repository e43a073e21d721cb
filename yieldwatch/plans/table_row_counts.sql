-- The six expected tables, all readable here, with their row counts.
SELECT table_name, true AS expected, true AS present, row_count
FROM (
    SELECT 'revenue_snapshots' AS table_name, (SELECT count(*) FROM revenue_snapshots) AS row_count
    UNION ALL SELECT 'cost_snapshots', (SELECT count(*) FROM cost_snapshots)
    UNION ALL SELECT 'request_counts', (SELECT count(*) FROM request_counts)
    UNION ALL SELECT 'registry_pages', (SELECT count(*) FROM registry_pages)
    UNION ALL SELECT 'visitor_responses', (SELECT count(*) FROM visitor_responses)
    UNION ALL SELECT 'catalog_columns', (SELECT count(*) FROM catalog_columns)
) counts
