WITH first_version AS (
  SELECT file_path, min(generation) AS generation FROM insurance_lines GROUP BY file_path
),
staged AS (
  SELECT l.file_path, l.generation, l.line_no, l.landed_at,
         CASE WHEN strpos(l.line, chr(9)) > 0 THEN substr(l.line, 1, strpos(l.line, chr(9)) - 1) ELSE l.line END AS value
  FROM insurance_lines l JOIN first_version f ON l.file_path = f.file_path AND l.generation = f.generation
  WHERE l.line_no > 1 AND l.line <> ''
),
loaded_version AS (
  SELECT f.file_path, f.generation, min(l.landed_at) AS landed_at
  FROM first_version f JOIN insurance_lines l ON l.file_path = f.file_path AND l.generation = f.generation
  GROUP BY f.file_path, f.generation
)
SELECT v.file_path, v.generation, count(s.line_no) AS lines
FROM loaded_version v LEFT JOIN staged s ON s.file_path = v.file_path AND s.generation = v.generation
WHERE NOT EXISTS (
  SELECT 1 FROM file_notices n
  WHERE n.event_type = 'OBJECT_FINALIZE' AND n.object_name = v.file_path AND n.generation = v.generation
)
GROUP BY v.file_path, v.generation
