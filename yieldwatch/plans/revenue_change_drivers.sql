-- Each site's weekly revenue change in 2024-01-01..2024-02-29, split into visitors, ad requests per visitor and
-- revenue per ad request.
WITH scorecard AS (
    WITH resp AS (
        SELECT *,
               coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END,
                        false) AS ok,
               CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
                    THEN CAST(json_extract(body, '$.results') AS JSON[]) END AS buckets
        FROM visitor_responses
    ),
    site_visitors AS (
        SELECT domain, date_from AS date, coalesce(list_sum(list_transform(
               list_filter(buckets, lambda b: starts_with(json_extract_string(b, '$.date'), CAST(date_from AS VARCHAR))),
               lambda b: coalesce(TRY_CAST(json_extract(b, '$.visitors') AS BIGINT), 0))), 0) AS visitors
        FROM (
            SELECT *, row_number() OVER (PARTITION BY domain, date_from ORDER BY fetched_at DESC, response_id DESC) AS rn
            FROM resp WHERE period = 'day' AND ok
        ) ranked
        WHERE rn = 1
    ),
    cost_rows AS (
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
    ),
    rev_rows AS (
        SELECT site_id, date AS day, revenue_micros, date_trunc('second', "timestamp") AS instant
        FROM revenue_snapshots
        WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
    ),
    rev_latest AS (
        SELECT r.site_id, r.day, sum(r.revenue_micros) / 1000000.0 AS revenue
        FROM rev_rows r
        JOIN (SELECT site_id, day, max(instant) AS instant FROM rev_rows GROUP BY site_id, day) m
          ON r.site_id = m.site_id AND r.day = m.day AND r.instant = m.instant
        GROUP BY r.site_id, r.day
    ),
    req AS (
        SELECT site_id, date AS day, CAST(sum(requests) AS BIGINT) AS total_requests
        FROM request_counts
        WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND requests > 0
        GROUP BY site_id, date
    ),
    domains AS (
        SELECT DISTINCT site_id, date AS day, domain
        FROM request_counts
        WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND requests > 0 AND domain IS NOT NULL
    ),
    vis AS (
        SELECT d.site_id, d.day, CAST(sum(v.visitors) AS BIGINT) AS visitors
        FROM domains d JOIN site_visitors v ON v.domain = d.domain AND v.date = d.day
        GROUP BY d.site_id, d.day
    ),
    keys AS (
        SELECT site_id, day FROM cost_latest
        UNION SELECT site_id, day FROM rev_latest
        UNION SELECT site_id, day FROM req
    )
    SELECT k.site_id, k.day AS date,
           coalesce(c.cost, 0.0) AS cost,
           coalesce(r.revenue, 0.0) AS revenue,
           coalesce(q.total_requests, 0) AS total_requests,
           v.visitors
    FROM keys k
    LEFT JOIN cost_latest c ON c.site_id = k.site_id AND c.day = k.day
    LEFT JOIN rev_latest r ON r.site_id = k.site_id AND r.day = k.day
    LEFT JOIN req q ON q.site_id = k.site_id AND q.day = k.day
    LEFT JOIN vis v ON v.site_id = k.site_id AND v.day = k.day
),
weekly AS (
    SELECT site_id, CAST(date_trunc('week', date) AS DATE) AS week_start, sum(revenue) AS revenue,
           CAST(sum(total_requests) AS DOUBLE) AS requests, CAST(sum(visitors) AS DOUBLE) AS visitors
    FROM scorecard
    WHERE site_id <> 0
    GROUP BY site_id, date_trunc('week', date)
    HAVING min(date_trunc('week', date)) >= (SELECT min(date) FROM scorecard)
       AND min(date_trunc('week', date)) + INTERVAL 6 DAY <= (SELECT max(date) FROM scorecard)
),
pairs AS (
    SELECT w.site_id, w.week_start, b.revenue AS previous_revenue, w.revenue,
           w.requests / nullif(b.requests, 0) AS requests_ratio, w.visitors / nullif(b.visitors, 0) AS visitors_ratio
    FROM weekly w
    JOIN weekly b ON b.site_id = w.site_id AND b.week_start = w.week_start - 7
)
SELECT site_id, week_start, previous_revenue, revenue,
       previous_revenue * (visitors_ratio - 1) + 0 * requests_ratio AS visitors_effect,
       previous_revenue * (requests_ratio - visitors_ratio) AS requests_effect,
       revenue - previous_revenue * requests_ratio + 0 * visitors_ratio AS yield_effect
FROM pairs
