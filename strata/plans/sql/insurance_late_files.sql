WITH v AS (SELECT file_path, generation, min(landed_at) AS landed_at FROM insurance_lines GROUP BY file_path, generation),
d AS (
  SELECT *, TRY_CAST(regexp_extract(file_path, '^insurance/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 1) || '-' ||
                     regexp_extract(file_path, '^insurance/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 2) || '-' ||
                     regexp_extract(file_path, '^insurance/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 3) AS DATE) AS path_date
  FROM v WHERE regexp_full_match(file_path, 'insurance/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+')
)
SELECT file_path, generation, path_date, landed_at,
       CAST(CAST(timezone('UTC', landed_at) AS DATE) - path_date AS BIGINT) AS days_late
FROM d WHERE CAST(timezone('UTC', landed_at) AS DATE) - path_date >= 2
