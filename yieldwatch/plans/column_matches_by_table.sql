-- Per table, the number and sorted names of columns whose name contains 'request' (case ignored).
SELECT table_name, count(*) AS n, list_sort(list(column_name)) AS columns
FROM catalog_columns
WHERE regexp_matches(column_name, 'request', 'i')
GROUP BY table_name
