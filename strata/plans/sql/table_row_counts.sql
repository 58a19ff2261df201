SELECT 'rating_rows' AS table_name, count(*) AS row_count FROM rating_rows
UNION ALL
SELECT 'rating_core' AS table_name, count(*) AS row_count FROM rating_core
UNION ALL
SELECT 'insurance_lines' AS table_name, count(*) AS row_count FROM insurance_lines
UNION ALL
SELECT 'file_notices' AS table_name, count(*) AS row_count FROM file_notices
UNION ALL
SELECT 'insurance_core' AS table_name, count(*) AS row_count FROM insurance_core
