-- Registered domains per closed visitor band for every day of 2024-01-01..2024-02-29.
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
newest AS (
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY domain, date_from) AS attempts,
               row_number() OVER (PARTITION BY domain, date_from ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM resp
        WHERE period = 'day' AND date_from BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
    ) ranked
    WHERE rn = 1
),
days AS (
    SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2024-03-01', INTERVAL 1 DAY) t(d)
),
report AS (
    SELECT g.domain, days.date,
           coalesce(CASE WHEN n.ok THEN coalesce(TRY_CAST(json_extract(
               list_filter(n.buckets, lambda b: json_extract_string(b, '$.date') = CAST(days.date AS VARCHAR))[1],
               '$.visitors') AS BIGINT), 0) ELSE 0 END, 0) AS visitors
    FROM registered g
    CROSS JOIN days
    LEFT JOIN newest n ON n.domain = g.domain AND n.date_from = days.date
),
bands(band_order, band, lo, hi) AS (
    VALUES (1, '0', 0, 0), (2, '1-100', 1, 100), (3, '101-1000', 101, 1000),
           (4, '1001-10000', 1001, 10000), (5, '10001+', 10001, NULL)
)
SELECT d.date, b.band,
       (SELECT count(*) FROM report r
        WHERE r.date = d.date AND r.visitors >= b.lo AND (b.hi IS NULL OR r.visitors <= b.hi)) AS n
FROM days d CROSS JOIN bands b
