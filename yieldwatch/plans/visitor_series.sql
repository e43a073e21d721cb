-- One row per result bucket of every successful stats response.
WITH resp AS (
    SELECT *,
           coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END,
                    false) AS ok,
           CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
                THEN CAST(json_extract(body, '$.results') AS JSON[]) END AS buckets
    FROM visitor_responses
)
SELECT response_id, domain, CAST(idx AS INTEGER) AS bucket_index, bucket_text,
       CASE WHEN regexp_matches(bucket_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(left(bucket_text, 10), '%Y-%m-%d') AS DATE) END AS bucket_date,
       visitors
FROM (
    SELECT response_id, domain,
           unnest(range(1, len(buckets) + 1)) AS idx,
           unnest(list_transform(buckets, lambda b: json_extract_string(b, '$.date'))) AS bucket_text,
           unnest(list_transform(buckets, lambda b: TRY_CAST(json_extract(b, '$.visitors') AS BIGINT))) AS visitors
    FROM resp
    WHERE ok AND buckets IS NOT NULL AND len(buckets) > 0
) b
