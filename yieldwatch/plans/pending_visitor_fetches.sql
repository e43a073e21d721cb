-- Registered domains and days of 2024-01-01..2024-02-29 without a successful day response.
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
days AS (
    SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2024-03-01', INTERVAL 1 DAY) t(d)
),
per_key AS (
    SELECT domain, date_from AS date, count(*) AS attempts, bool_or(ok) AS any_ok
    FROM resp WHERE period = 'day'
    GROUP BY domain, date_from
)
SELECT g.domain, days.date, coalesce(p.attempts, 0) AS attempts
FROM registered g
CROSS JOIN days
LEFT JOIN per_key p ON p.domain = g.domain AND p.date = days.date
WHERE NOT coalesce(p.any_ok, false)
