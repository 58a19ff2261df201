WITH first_version AS (
  SELECT file_path, min(generation) AS generation FROM insurance_files GROUP BY file_path
),
parts AS (
  SELECT f.file_path, f.generation, string_split(replace(f.content, chr(13) || chr(10), chr(10)), chr(10)) AS lines
  FROM insurance_files f JOIN first_version v ON f.file_path = v.file_path AND f.generation = v.generation
),
numbered AS (
  SELECT file_path, generation, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM parts
)
SELECT file_path, generation, line_no, string_split(line, chr(9))[1] AS value
FROM numbered WHERE line_no > 1 AND line <> ''
