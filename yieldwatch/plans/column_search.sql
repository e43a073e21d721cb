-- Described columns whose name contains 'request', ASCII letter case ignored.
SELECT table_name, column_name, data_type
FROM catalog_columns
WHERE regexp_matches(column_name, 'request', 'i')
