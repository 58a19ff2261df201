WITH arrivals AS (
  SELECT object_name, generation, min(publish_time) AS first_at FROM file_notices
  WHERE event_type = 'OBJECT_FINALIZE' GROUP BY object_name, generation
),
chosen AS (
  SELECT object_name AS file_path, arg_min(generation, (first_at, generation)) AS generation FROM arrivals GROUP BY object_name
)
SELECT l.file_path, l.generation, l.line_no,
       CASE WHEN strpos(l.line, chr(9)) > 0 THEN substr(l.line, 1, strpos(l.line, chr(9)) - 1) ELSE l.line END AS value
FROM insurance_lines l JOIN chosen c ON l.file_path = c.file_path AND l.generation = c.generation
WHERE l.line_no > 1 AND l.line <> ''
