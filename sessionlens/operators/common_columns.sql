-- Columns both feature runs share, with Spark SQL type names.
WITH e AS (SELECT column_name, column_type AS data_type FROM (DESCRIBE SELECT * FROM features_expected)),
a AS (SELECT column_name, column_type AS data_type FROM (DESCRIBE SELECT * FROM features_actual))
SELECT e.column_name,
       CASE e.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' ELSE lower(e.data_type) END AS expected_type,
       CASE a.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' ELSE lower(a.data_type) END AS actual_type
FROM e JOIN a ON e.column_name = a.column_name
