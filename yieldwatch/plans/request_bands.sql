-- Site and domain pairs per half-open request band, 2024-01-01..2024-02-29.
WITH pairs AS (
    SELECT site_id, domain, sum(requests) AS total_requests
    FROM request_counts
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND requests > 0
    GROUP BY site_id, domain
),
bands(band_order, band, lo, hi) AS (
    VALUES (1, '0-1K', 0, 1000), (2, '1K-10K', 1000, 10000), (3, '10K-100K', 10000, 100000),
           (4, '100K-1M', 100000, 1000000), (5, '1M+', 1000000, NULL)
)
SELECT CAST(b.band_order AS INTEGER) AS band_order, b.band,
       count(p.site_id) AS n
FROM bands b
LEFT JOIN pairs p ON p.total_requests >= b.lo AND (b.hi IS NULL OR p.total_requests < b.hi)
GROUP BY b.band_order, b.band
