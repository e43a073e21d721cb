-- The visitors table after merging every stored response: per domain and day, the newest
-- successful day response (greatest fetched_at, then response_id) and the sum of its buckets of that day.
WITH resp AS (
    SELECT *,
           coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END,
                    false) AS ok,
           CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
                THEN CAST(json_extract(body, '$.results') AS JSON[]) END AS buckets
    FROM visitor_responses
)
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
