-- For every date with positive requests, site and domain pairs per half-open band.
WITH daily AS (
    SELECT site_id, date, domain, sum(requests) AS total_requests
    FROM request_counts
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND requests > 0
    GROUP BY site_id, date, domain
),
bands(band_order, band, lo, hi) AS (
    VALUES (1, '0-1K', 0, 1000), (2, '1K-10K', 1000, 10000), (3, '10K-100K', 10000, 100000),
           (4, '100K-1M', 100000, 1000000), (5, '1M+', 1000000, NULL)
),
days AS (SELECT DISTINCT date FROM daily)
SELECT d.date, b.band,
       (SELECT count(*) FROM daily x
        WHERE x.date = d.date AND x.total_requests >= b.lo AND (b.hi IS NULL OR x.total_requests < b.hi)) AS n
FROM days d CROSS JOIN bands b
