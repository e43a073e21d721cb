-- Per site and domain: positive requests of 2024-01-15..2024-01-21 against the visitors of
-- the newest custom response for that exact range (null without one).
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
),
period AS (
    SELECT domain, CASE WHEN ok THEN coalesce(list_sum(list_transform(buckets,
           lambda b: coalesce(TRY_CAST(json_extract(b, '$.visitors') AS BIGINT), 0))), 0) ELSE 0 END AS visitors FROM newest
),
pairs AS (
    SELECT site_id, domain, CAST(sum(requests) AS BIGINT) AS total_requests,
           count(DISTINCT date) AS days_with_data
    FROM request_counts
    WHERE date BETWEEN DATE '2024-01-15' AND DATE '2024-01-21' AND requests > 0
    GROUP BY site_id, domain
)
SELECT p.site_id, p.domain, p.total_requests, p.days_with_data, v.visitors,
       CASE WHEN v.visitors <> 0 THEN CAST(p.total_requests AS DOUBLE) / v.visitors END AS requests_per_visitor,
       CAST(v.visitors AS DOUBLE) / p.total_requests AS visitors_per_request
FROM pairs p
LEFT JOIN period v ON v.domain = p.domain
