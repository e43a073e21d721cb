-- Selection 'all' of the registry: requests against visitors per site, date and domain, 2024-01-01..2024-02-29: visitors of
-- registered domains from the newest successful day fetch (0 if none), null otherwise.
WITH registry AS (
    SELECT CAST(row_number() OVER (ORDER BY page, idx) AS BIGINT) AS position,
           CASE WHEN json_type(item, '$.domain') = 'VARCHAR'
                THEN json_extract_string(item, '$.domain') END AS domain
    FROM (
        SELECT page,
               unnest(range(CAST(json_array_length(body) AS BIGINT))) AS idx,
               unnest(CAST(CAST(body AS JSON) AS JSON[])) AS item
        FROM registry_pages
        WHERE json_valid(body) AND json_type(body) = 'ARRAY'
    ) items
),
registered AS (
    SELECT DISTINCT domain FROM registry WHERE domain IS NOT NULL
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
    SELECT domain, date_from AS date, coalesce(list_sum(list_transform(
           list_filter(buckets, lambda b: starts_with(json_extract_string(b, '$.date'), CAST(date_from AS VARCHAR))),
           lambda b: coalesce(TRY_CAST(json_extract(b, '$.visitors') AS BIGINT), 0))), 0) AS visitors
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
),
traffic AS (
    SELECT d.site_id, d.date, d.domain, d.total_requests,
           CASE WHEN g.domain IS NOT NULL THEN coalesce(v.visitors, 0) END AS visitors
    FROM daily d
    LEFT JOIN registered g ON g.domain = d.domain
    LEFT JOIN site_visitors v ON v.domain = d.domain AND v.date = d.date
)
SELECT site_id, date, domain, total_requests, visitors,
       CASE WHEN visitors <> 0 THEN CAST(total_requests AS DOUBLE) / visitors END AS requests_per_visitor,
       CAST(visitors AS DOUBLE) / total_requests AS visitors_per_request
FROM traffic
