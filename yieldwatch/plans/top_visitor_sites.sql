-- The ten registered domains with the most visitors on 2024-01-15.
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
day_newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY domain ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM resp WHERE period = 'day' AND date_from = DATE '2024-01-15'
    ) ranked WHERE rn = 1
),
report AS (
    SELECT g.domain, DATE '2024-01-15' AS date,
           coalesce(CASE WHEN n.ok THEN coalesce(TRY_CAST(json_extract(
           list_filter(n.buckets, lambda b: json_extract_string(b, '$.date') = CAST(n.date_from AS VARCHAR))[1],
           '$.visitors') AS BIGINT), 0) ELSE 0 END, 0) AS visitors,
           coalesce(n.ok, false) AS fetch_ok
    FROM registered g
    LEFT JOIN day_newest n ON n.domain = g.domain
)
SELECT CAST(rank AS INTEGER) AS rank, domain, visitors
FROM (SELECT row_number() OVER (ORDER BY visitors DESC, domain) AS rank, domain, visitors FROM report) ranked
WHERE rank <= 10
