-- Newest non-null domain per site among revenue rows dated 2024-01-15 (lookback of one day).
SELECT site_id, domain
FROM (
    SELECT site_id, domain,
           row_number() OVER (PARTITION BY site_id
                              ORDER BY date_trunc('second', "timestamp") DESC, domain DESC) AS rn
    FROM revenue_snapshots
    WHERE date = DATE '2024-01-15' AND domain IS NOT NULL
) ranked
WHERE rn = 1
