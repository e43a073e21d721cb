-- Fetch keys whose newest attempt failed, with its status, time and the attempt count.
WITH resp AS (
    SELECT *,
           coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END,
                    false) AS ok,
           CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
                THEN CAST(json_extract(body, '$.results') AS JSON[]) END AS buckets
    FROM visitor_responses
),
newest AS (
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY domain, period, date_from, date_to) AS attempts,
               row_number() OVER (PARTITION BY domain, period, date_from, date_to ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM resp
        WHERE true
    ) ranked
    WHERE rn = 1
)
SELECT domain, period, date_from, date_to, status, fetched_at, attempts
FROM newest
WHERE NOT ok
