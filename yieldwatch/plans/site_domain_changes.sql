-- Site-days of 2024-01-01..2024-02-29 whose latest-snapshot domain (greatest non-null at the
-- latest instant) differs from the one of the site's previous day with such a domain.
WITH rev_rows AS (
    SELECT site_id, date, domain, date_trunc('second', "timestamp") AS instant
    FROM revenue_snapshots
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
),
daily AS (
    SELECT r.site_id, r.date, max(r.domain) AS domain
    FROM rev_rows r
    JOIN (SELECT site_id, date, max(instant) AS instant FROM rev_rows GROUP BY site_id, date) m
      ON m.site_id = r.site_id AND m.date = r.date AND m.instant = r.instant
    GROUP BY r.site_id, r.date
    HAVING max(r.domain) IS NOT NULL
),
ordered AS (
    SELECT site_id, date, domain,
           lag(date) OVER (PARTITION BY site_id ORDER BY date) AS previous_date,
           lag(domain) OVER (PARTITION BY site_id ORDER BY date) AS previous_domain
    FROM daily
)
SELECT site_id, date, previous_date, previous_domain, domain
FROM ordered
WHERE previous_domain IS NOT NULL AND previous_domain <> domain
