-- Visitors of each fetched domain over 2024-01-15..2024-01-21: all buckets of the newest
-- custom response for exactly that range summed; 0 for a failed fetch.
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
        WHERE period = 'custom' AND date_from = DATE '2024-01-15' AND date_to = DATE '2024-01-21'
    ) ranked
    WHERE rn = 1
)
SELECT domain, DATE '2024-01-15' AS start_date, DATE '2024-01-21' AS end_date,
       CASE WHEN ok THEN coalesce(list_sum(list_transform(buckets,
           lambda b: coalesce(TRY_CAST(json_extract(b, '$.visitors') AS BIGINT), 0))), 0) ELSE 0 END AS visitors,
       ok AS fetch_ok
FROM newest
