-- Every described column beside the row count of its table when that table is readable.
WITH counts AS (
    SELECT 'revenue_snapshots' AS table_name, (SELECT count(*) FROM revenue_snapshots) AS row_count
    UNION ALL SELECT 'cost_snapshots', (SELECT count(*) FROM cost_snapshots)
    UNION ALL SELECT 'request_counts', (SELECT count(*) FROM request_counts)
    UNION ALL SELECT 'registry_pages', (SELECT count(*) FROM registry_pages)
    UNION ALL SELECT 'visitor_responses', (SELECT count(*) FROM visitor_responses)
    UNION ALL SELECT 'catalog_columns', (SELECT count(*) FROM catalog_columns)
)
SELECT c.table_name, c.column_name, c.data_type, c.comment, n.row_count
FROM catalog_columns c
LEFT JOIN counts n ON n.table_name = c.table_name
