-- The site list as (position, domain): array elements in page order, 1-based.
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
)
SELECT position, domain FROM registry
