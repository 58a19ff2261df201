WITH versions AS (
  SELECT file_path, generation, date_trunc('month', timezone('UTC', min(landed_at)))::DATE AS landed_month
  FROM insurance_lines GROUP BY file_path, generation
),
held AS (
  SELECT m.run_month, v.file_path, max(v.generation) AS generation
  FROM (SELECT DISTINCT landed_month AS run_month FROM versions) m JOIN versions v ON v.landed_month <= m.run_month
  GROUP BY m.run_month, v.file_path
),
staged AS (
  SELECT file_path, generation, line_no, landed_at,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS value
  FROM insurance_lines
  WHERE line_no > 1 AND line <> ''
),
typed AS (
  SELECT file_path,
         generation,
         line_no,
         landed_at,
         value,
         CASE WHEN NULLIF(string_split(value, ',')[1], '') IS NULL THEN NULL WHEN regexp_full_match(NULLIF(string_split(value, ',')[1], ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(string_split(value, ',')[1], '') AS DECIMAL(38,0)) AS BIGINT) END AS age,
         NULLIF(string_split(value, ',')[2], '') AS sex,
         CAST(CASE WHEN NULLIF(string_split(value, ',')[3], '') IS NULL THEN NULL WHEN regexp_full_match(NULLIF(string_split(value, ',')[3], ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NULLIF(string_split(value, ',')[3], '') AS DECIMAL(9,4)) END AS DECIMAL(9,4)) AS bmi,
         CASE WHEN NULLIF(string_split(value, ',')[4], '') IS NULL THEN NULL WHEN regexp_full_match(NULLIF(string_split(value, ',')[4], ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(string_split(value, ',')[4], '') AS DECIMAL(38,0)) AS BIGINT) END AS children,
         NULLIF(string_split(value, ',')[5], '') AS smoker,
         NULLIF(string_split(value, ',')[6], '') AS region,
         CAST(CASE WHEN NULLIF(string_split(value, ',')[7], '') IS NULL THEN NULL WHEN regexp_full_match(NULLIF(string_split(value, ',')[7], ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NULLIF(string_split(value, ',')[7], '') AS DECIMAL(17,7)) END AS DECIMAL(17,7)) AS charges,
         CASE WHEN len(string_split(value, ',')) <> 7 THEN 'fields'
              WHEN NULLIF(string_split(value, ',')[1], '') IS NOT NULL AND (CASE WHEN NULLIF(string_split(value, ',')[1], '') IS NULL THEN NULL WHEN regexp_full_match(NULLIF(string_split(value, ',')[1], ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(string_split(value, ',')[1], '') AS DECIMAL(38,0)) AS BIGINT) END) IS NULL THEN 'age'
              WHEN length(NULLIF(string_split(value, ',')[2], '')) > 8 THEN 'sex'
              WHEN NULLIF(string_split(value, ',')[3], '') IS NOT NULL AND (CAST(CASE WHEN NULLIF(string_split(value, ',')[3], '') IS NULL THEN NULL WHEN regexp_full_match(NULLIF(string_split(value, ',')[3], ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NULLIF(string_split(value, ',')[3], '') AS DECIMAL(9,4)) END AS DECIMAL(9,4))) IS NULL THEN 'bmi'
              WHEN NULLIF(string_split(value, ',')[4], '') IS NOT NULL AND (CASE WHEN NULLIF(string_split(value, ',')[4], '') IS NULL THEN NULL WHEN regexp_full_match(NULLIF(string_split(value, ',')[4], ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(NULLIF(string_split(value, ',')[4], '') AS DECIMAL(38,0)) AS BIGINT) END) IS NULL THEN 'children'
              WHEN length(NULLIF(string_split(value, ',')[5], '')) > 4 THEN 'smoker'
              WHEN length(NULLIF(string_split(value, ',')[6], '')) > 16 THEN 'region'
              WHEN NULLIF(string_split(value, ',')[7], '') IS NOT NULL AND (CAST(CASE WHEN NULLIF(string_split(value, ',')[7], '') IS NULL THEN NULL WHEN regexp_full_match(NULLIF(string_split(value, ',')[7], ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(NULLIF(string_split(value, ',')[7], '') AS DECIMAL(17,7)) END AS DECIMAL(17,7))) IS NULL THEN 'charges' END AS bad_field,
         'stage.insurance' AS source_table,
         CAST(timezone('UTC', landed_at) AS DATE) AS insert_date
  FROM staged
),
core AS (
  SELECT run_month, age, bmi, smoker, region, charges
  FROM insurance_core CROSS JOIN (SELECT DISTINCT run_month FROM held)
  UNION ALL
  SELECT h.run_month, t.age, t.bmi, t.smoker, t.region, t.charges
  FROM typed t JOIN held h ON h.file_path = t.file_path AND h.generation = t.generation WHERE t.bad_field IS NULL
)
SELECT run_month, 'smokers_people' AS report, region AS group_key, count(*) AS people, CAST(NULL AS DECIMAL(38,7)) AS ins_pays
FROM core WHERE smoker = 'yes' GROUP BY run_month, region
UNION ALL
SELECT run_month, 'obesity_people', region, count(*), CAST(NULL AS DECIMAL(38,7)) FROM core WHERE bmi > 30 GROUP BY run_month, region
UNION ALL
SELECT run_month, 'ins_pays', CAST(age AS VARCHAR), CAST(NULL AS BIGINT), CAST(sum(charges) AS DECIMAL(38,7)) FROM core GROUP BY run_month, age
