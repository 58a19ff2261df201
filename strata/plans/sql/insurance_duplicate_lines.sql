WITH first_version AS (
  SELECT file_path, min(generation) AS generation FROM insurance_lines GROUP BY file_path
),
staged AS (
  SELECT l.file_path, l.generation, l.line_no, l.landed_at,
         CASE WHEN strpos(l.line, chr(9)) > 0 THEN substr(l.line, 1, strpos(l.line, chr(9)) - 1) ELSE l.line END AS value
  FROM insurance_lines l JOIN first_version f ON l.file_path = f.file_path AND l.generation = f.generation
  WHERE l.line_no > 1 AND l.line <> ''
)
SELECT value, count(*) AS copies, count(DISTINCT file_path) AS files FROM staged GROUP BY value HAVING count(*) > 1
