-- Domain-days of 2024-01-01..2024-02-29 whose visitors (newest successful day fetch) fell below half
-- of the mean over the domain's fetched days among the 7 calendar days before, with at least 4 such days.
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
           lambda b: coalesce(TRY_CAST(json_extract(b, '$.visitors') AS BIGINT), 0))), 0) AS visitors
    FROM (
        SELECT *, row_number() OVER (PARTITION BY domain, date_from ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM resp
        WHERE period = 'day' AND ok AND date_from BETWEEN DATE '2023-12-25' AND DATE '2024-02-29'
    ) ranked
    WHERE rn = 1
),
windowed AS (
    SELECT domain, date, visitors,
           count(visitors) OVER w AS baseline_days,
           sum(visitors) OVER w AS baseline_sum
    FROM site_visitors
    WINDOW w AS (PARTITION BY domain ORDER BY date
                 RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
)
SELECT domain, date, visitors, baseline_days, baseline_sum / baseline_days AS baseline_mean
FROM windowed
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
  AND baseline_days >= 4
  AND visitors * baseline_days < baseline_sum * 0.5
