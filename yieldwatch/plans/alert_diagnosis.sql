-- Every low-revenue alert row of 2024-01-01..2024-02-29 with its clicks, visitors and ad requests, and the first
-- step from paid click to revenue that shows nothing.
WITH cost_rows AS (
    SELECT site_id, cost, date_trunc('second', "timestamp") AS instant,
           CAST(timezone('America/Sao_Paulo', "timestamp") AS DATE) AS day
    FROM cost_snapshots
),
cost_latest AS (
    SELECT c.site_id, c.day, sum(c.cost) AS cost
    FROM cost_rows c
    JOIN (SELECT site_id, day, max(instant) AS instant FROM cost_rows GROUP BY site_id, day) m
      ON c.site_id = m.site_id AND c.day = m.day AND c.instant = m.instant
    WHERE c.day BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
    GROUP BY c.site_id, c.day
    HAVING sum(c.cost) > 0
),
rev_rows AS (
    SELECT site_id, date AS day, domain, revenue_micros, date_trunc('second', "timestamp") AS instant
    FROM revenue_snapshots
),
rev_latest AS (
    SELECT r.site_id, r.day, sum(r.revenue_micros) / 1000000.0 AS revenue, max(r.domain) AS domain
    FROM rev_rows r
    JOIN (SELECT site_id, day, max(instant) AS instant FROM rev_rows GROUP BY site_id, day) m
      ON r.site_id = m.site_id AND r.day = m.day AND r.instant = m.instant
    GROUP BY r.site_id, r.day
),
recent AS (
    SELECT site_id, day, domain
    FROM (
        SELECT site_id, day, domain,
               row_number() OVER (PARTITION BY site_id, day ORDER BY instant DESC, domain DESC) AS rn
        FROM rev_rows
        WHERE domain IS NOT NULL
    ) ranked
    WHERE rn = 1
),
alert AS (
    SELECT c.day AS report_date, c.site_id,
           coalesce(r.domain, d.domain, 'unknown') AS domain,
           c.cost,
           coalesce(r.revenue, 0.0) AS revenue
    FROM cost_latest c
    LEFT JOIN rev_latest r ON r.site_id = c.site_id AND r.day = c.day
    LEFT JOIN recent d ON d.site_id = c.site_id AND d.day = c.day
    WHERE coalesce(r.revenue, 0.0) <= 1.0 AND c.site_id <> 0
),
rounded AS (
    SELECT report_date, site_id, domain,
           round_even(cost * 100, 0) / 100 AS cost,
           round_even(revenue * 1000000, 0) / 1000000 AS revenue
    FROM alert
),
resp AS (
    SELECT *,
           coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END,
                    false) AS ok,
           CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
                THEN CAST(json_extract(body, '$.results') AS JSON[]) END AS buckets
    FROM visitor_responses
),
site_visitors AS (
    SELECT domain, date_from AS date,
           coalesce(list_sum(list_transform(
               list_filter(buckets, lambda b: starts_with(json_extract_string(b, '$.date'), CAST(date_from AS VARCHAR))),
               lambda b: coalesce(TRY_CAST(json_extract(b, '$.visitors') AS BIGINT), 0))), 0) AS visitors,
           response_id,
           fetched_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY domain, date_from ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM resp WHERE period = 'day' AND ok
    ) ranked
    WHERE rn = 1
),
figures AS (
    SELECT a.report_date, a.site_id, a.domain, a.cost,
           (SELECT CAST(sum(s.clicks) AS BIGINT) FROM campaign_stats s
            WHERE s.site_id = a.site_id AND s.date = a.report_date) AS clicks,
           v.visitors,
           CAST(coalesce((SELECT sum(q.requests) FROM request_counts q
                          WHERE q.site_id = a.site_id AND q.date = a.report_date AND q.requests > 0), 0) AS BIGINT) AS total_requests,
           a.revenue,
           (SELECT max(r.date) FROM revenue_snapshots r
            WHERE r.site_id = a.site_id AND r.date <= a.report_date) AS last_revenue_date
    FROM rounded a
    LEFT JOIN site_visitors v ON v.domain = a.domain AND v.date = a.report_date
)
SELECT *,
       CASE WHEN revenue > 0 THEN 'yield'
            WHEN total_requests > 0 THEN 'revenue'
            WHEN visitors > 0 THEN 'requests'
            WHEN visitors = 0 AND clicks > 0 THEN 'visitors'
            ELSE 'unknown' END AS lost_at
FROM figures
