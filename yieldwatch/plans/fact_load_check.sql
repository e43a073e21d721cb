-- Rows, repeated rows and sites of each fact table and day, and whether the day is missing, partial or complete.
WITH counted AS (
    SELECT 'revenue_snapshots' AS table_name, date, count(*) AS n_rows, count(DISTINCT r) AS n_distinct, count(DISTINCT site_id) AS n_sites
    FROM revenue_snapshots r GROUP BY date
    UNION ALL
    SELECT 'cost_snapshots', CAST(timezone('America/Sao_Paulo', "timestamp") AS DATE) AS date, count(*), count(DISTINCT r), count(DISTINCT site_id)
    FROM cost_snapshots r GROUP BY 2
    UNION ALL
    SELECT 'request_counts', date, count(*), count(DISTINCT r), count(DISTINCT site_id) FROM request_counts r GROUP BY date
    UNION ALL
    SELECT 'campaign_stats', date, count(*), count(DISTINCT r), count(DISTINCT site_id) FROM campaign_stats r GROUP BY date
),
days AS (
    SELECT CAST(unnest(range(CAST(min(date) AS TIMESTAMP), CAST(max(date) + 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date FROM counted
),
grid AS (
    SELECT t.table_name, d.date FROM (SELECT DISTINCT table_name FROM counted) t CROSS JOIN days d
),
usual AS (
    SELECT g.table_name, g.date, CAST(median(c.n_sites) AS DOUBLE) AS usual_sites
    FROM grid g
    LEFT JOIN counted c ON c.table_name = g.table_name AND c.date BETWEEN g.date - 7 AND g.date - 1
    GROUP BY g.table_name, g.date
)
SELECT u.table_name, u.date, coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_rows - c.n_distinct, 0) AS repeated_rows,
       coalesce(c.n_sites, 0) AS n_sites, u.usual_sites,
       CASE WHEN c.n_rows IS NULL THEN 'missing' WHEN c.n_sites < 0.75 * u.usual_sites THEN 'partial' ELSE 'complete' END AS status
FROM usual u
LEFT JOIN counted c ON c.table_name = u.table_name AND c.date = u.date
