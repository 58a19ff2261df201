SELECT 'rating_core' AS table_name, source_table, insert_date, count(*) AS n_rows FROM rating_core GROUP BY source_table, insert_date
UNION ALL
SELECT 'insurance_core', source_table, insert_date, count(*) FROM insurance_core GROUP BY source_table, insert_date
