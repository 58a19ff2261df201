WITH latest AS (SELECT file_name FROM rating_rows ORDER BY received_at DESC, file_name DESC LIMIT 1),
rec AS (SELECT * FROM rating_rows WHERE file_name = (SELECT file_name FROM latest))
SELECT row_no, 'id' AS field, id AS value FROM rec WHERE id IS NOT NULL
UNION ALL
SELECT row_no, 'name' AS field, name AS value FROM rec WHERE name IS NOT NULL
UNION ALL
SELECT row_no, 'year' AS field, year AS value FROM rec WHERE year IS NOT NULL
UNION ALL
SELECT row_no, 'metacritic_rating' AS field, metacritic_rating AS value FROM rec WHERE metacritic_rating IS NOT NULL
UNION ALL
SELECT row_no, 'reviewer_rating' AS field, reviewer_rating AS value FROM rec WHERE reviewer_rating IS NOT NULL
UNION ALL
SELECT row_no, 'positivity_ratio' AS field, positivity_ratio AS value FROM rec WHERE positivity_ratio IS NOT NULL
UNION ALL
SELECT row_no, 'to_beat_main' AS field, to_beat_main AS value FROM rec WHERE to_beat_main IS NOT NULL
UNION ALL
SELECT row_no, 'to_beat_extra' AS field, to_beat_extra AS value FROM rec WHERE to_beat_extra IS NOT NULL
UNION ALL
SELECT row_no, 'to_beat_completionist' AS field, to_beat_completionist AS value FROM rec WHERE to_beat_completionist IS NOT NULL
UNION ALL
SELECT row_no, 'extra_content_length' AS field, extra_content_length AS value FROM rec WHERE extra_content_length IS NOT NULL
UNION ALL
SELECT row_no, 'tags' AS field, tags AS value FROM rec WHERE tags IS NOT NULL
