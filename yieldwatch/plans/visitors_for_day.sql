-- Visitors of each fetched domain on 2024-01-15 from its newest day response: the first
-- bucket whose date text equals the day exactly, else 0; 0 for a failed fetch.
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
        SELECT *, count(*) OVER (PARTITION BY domain) AS attempts,
               row_number() OVER (PARTITION BY domain ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM resp
        WHERE period = 'day' AND date_from = DATE '2024-01-15'
    ) ranked
    WHERE rn = 1
)
SELECT domain, date_from AS date, CASE WHEN ok THEN coalesce(TRY_CAST(json_extract(
           list_filter(buckets, lambda b: json_extract_string(b, '$.date') = CAST(date_from AS VARCHAR))[1],
           '$.visitors') AS BIGINT), 0) ELSE 0 END AS visitors, ok AS fetch_ok, response_id
FROM newest
