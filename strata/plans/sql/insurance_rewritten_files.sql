WITH v AS (
  SELECT file_path, generation, count(*) FILTER (WHERE line_no > 1 AND line <> '') AS records
  FROM insurance_lines GROUP BY file_path, generation
),
p AS (SELECT file_path, count(*) AS versions, min(generation) AS loaded_generation FROM v GROUP BY file_path HAVING count(*) > 1)
SELECT p.file_path, p.versions, p.loaded_generation,
       CAST(sum(v.records) FILTER (WHERE v.generation <> p.loaded_generation) AS BIGINT) AS ignored_lines
FROM p JOIN v USING (file_path) GROUP BY p.file_path, p.versions, p.loaded_generation
