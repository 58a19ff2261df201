SELECT 'anlz.smokers_people' AS report_name, count(*) AS row_count, count(*) > 0 AS passed
FROM (SELECT DISTINCT region FROM insurance_core WHERE smoker = 'yes')
UNION ALL
SELECT 'anlz.obesity_people', count(*), count(*) > 0 FROM (SELECT DISTINCT region FROM insurance_core WHERE bmi > 30)
UNION ALL
SELECT 'anlz.ins_pays', count(*), count(*) > 0 FROM (SELECT DISTINCT age FROM insurance_core)
