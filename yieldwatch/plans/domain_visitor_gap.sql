-- Site, day and domain of 2024-01-01..2024-02-29 with at least 1000 positive ad requests whose
-- newest successful day fetch reports 0 visitors for the domain.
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
           lambda b: coalesce(TRY_CAST(json_extract(b, '$.visitors') AS BIGINT), 0))), 0) AS visitors,
           response_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY domain, date_from ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM resp WHERE period = 'day' AND ok
    ) ranked
    WHERE rn = 1
),
daily AS (
    SELECT site_id, date, domain, CAST(sum(requests) AS BIGINT) AS total_requests
    FROM request_counts
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' AND requests > 0
    GROUP BY site_id, date, domain
)
SELECT d.site_id, d.date, d.domain, d.total_requests, v.response_id
FROM daily d
JOIN site_visitors v ON v.domain = d.domain AND v.date = d.date
WHERE d.total_requests >= 1000 AND v.visitors = 0
