WITH n AS (SELECT file_name, count(*) AS records FROM rating_rows GROUP BY file_name)
SELECT r.file_name, 'id' AS field, count(*) AS missing, any_value(n.records) AS records FROM rating_rows r JOIN n USING (file_name) WHERE r.id IS NULL GROUP BY r.file_name
UNION ALL
SELECT r.file_name, 'name' AS field, count(*) AS missing, any_value(n.records) AS records FROM rating_rows r JOIN n USING (file_name) WHERE r.name IS NULL GROUP BY r.file_name
UNION ALL
SELECT r.file_name, 'year' AS field, count(*) AS missing, any_value(n.records) AS records FROM rating_rows r JOIN n USING (file_name) WHERE r.year IS NULL GROUP BY r.file_name
UNION ALL
SELECT r.file_name, 'metacritic_rating' AS field, count(*) AS missing, any_value(n.records) AS records FROM rating_rows r JOIN n USING (file_name) WHERE r.metacritic_rating IS NULL GROUP BY r.file_name
UNION ALL
SELECT r.file_name, 'reviewer_rating' AS field, count(*) AS missing, any_value(n.records) AS records FROM rating_rows r JOIN n USING (file_name) WHERE r.reviewer_rating IS NULL GROUP BY r.file_name
UNION ALL
SELECT r.file_name, 'positivity_ratio' AS field, count(*) AS missing, any_value(n.records) AS records FROM rating_rows r JOIN n USING (file_name) WHERE r.positivity_ratio IS NULL GROUP BY r.file_name
UNION ALL
SELECT r.file_name, 'to_beat_main' AS field, count(*) AS missing, any_value(n.records) AS records FROM rating_rows r JOIN n USING (file_name) WHERE r.to_beat_main IS NULL GROUP BY r.file_name
UNION ALL
SELECT r.file_name, 'to_beat_extra' AS field, count(*) AS missing, any_value(n.records) AS records FROM rating_rows r JOIN n USING (file_name) WHERE r.to_beat_extra IS NULL GROUP BY r.file_name
UNION ALL
SELECT r.file_name, 'to_beat_completionist' AS field, count(*) AS missing, any_value(n.records) AS records FROM rating_rows r JOIN n USING (file_name) WHERE r.to_beat_completionist IS NULL GROUP BY r.file_name
UNION ALL
SELECT r.file_name, 'extra_content_length' AS field, count(*) AS missing, any_value(n.records) AS records FROM rating_rows r JOIN n USING (file_name) WHERE r.extra_content_length IS NULL GROUP BY r.file_name
UNION ALL
SELECT r.file_name, 'tags' AS field, count(*) AS missing, any_value(n.records) AS records FROM rating_rows r JOIN n USING (file_name) WHERE r.tags IS NULL GROUP BY r.file_name
