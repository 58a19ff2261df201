WITH typed AS (
  SELECT file_name,
         received_at,
         row_no,
         id AS id_text,
         CASE WHEN id IS NULL THEN NULL WHEN regexp_full_match(id, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(id AS DECIMAL(38,0)) AS BIGINT) END AS id_v,
         name AS name_v,
         CASE WHEN year IS NULL OR year = '' THEN 0 WHEN regexp_full_match(year, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(year AS DECIMAL(38,0)) AS BIGINT) END AS year_v,
         CASE WHEN metacritic_rating IS NULL OR metacritic_rating = '' THEN 0 WHEN regexp_full_match(metacritic_rating, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(metacritic_rating AS DECIMAL(38,0)) AS BIGINT) END AS metacritic_rating_v,
         CASE WHEN reviewer_rating IS NULL OR reviewer_rating = '' THEN 0 WHEN regexp_full_match(reviewer_rating, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(reviewer_rating AS DECIMAL(38,0)) AS BIGINT) END AS reviewer_rating_v,
         CAST(CASE WHEN positivity_ratio IS NULL OR positivity_ratio = '' THEN 0 WHEN regexp_full_match(positivity_ratio, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(positivity_ratio AS DECIMAL(17,14)) END AS DECIMAL(17,14)) AS positivity_ratio_v,
         CAST(CASE WHEN to_beat_main IS NULL OR to_beat_main = '' THEN 0 WHEN regexp_full_match(to_beat_main, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(to_beat_main AS DECIMAL(6,2)) END AS DECIMAL(6,2)) AS to_beat_main_v,
         CAST(CASE WHEN to_beat_extra IS NULL OR to_beat_extra = '' THEN 0 WHEN regexp_full_match(to_beat_extra, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(to_beat_extra AS DECIMAL(6,2)) END AS DECIMAL(6,2)) AS to_beat_extra_v,
         CAST(CASE WHEN to_beat_completionist IS NULL OR to_beat_completionist = '' THEN 0 WHEN regexp_full_match(to_beat_completionist, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(to_beat_completionist AS DECIMAL(7,2)) END AS DECIMAL(7,2)) AS to_beat_completionist_v,
         CAST(CASE WHEN extra_content_length IS NULL OR extra_content_length = '' THEN 0 WHEN regexp_full_match(extra_content_length, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(extra_content_length AS DECIMAL(7,2)) END AS DECIMAL(7,2)) AS extra_content_length_v,
         tags AS tags_v,
         CASE WHEN id IS NOT NULL AND (CASE WHEN id IS NULL THEN NULL WHEN regexp_full_match(id, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(id AS DECIMAL(38,0)) AS BIGINT) END) IS NULL THEN 'id'
              WHEN length(name) > 256 THEN 'name'
              WHEN (CASE WHEN year IS NULL OR year = '' THEN 0 WHEN regexp_full_match(year, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(year AS DECIMAL(38,0)) AS BIGINT) END) IS NULL THEN 'year'
              WHEN (CASE WHEN metacritic_rating IS NULL OR metacritic_rating = '' THEN 0 WHEN regexp_full_match(metacritic_rating, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(metacritic_rating AS DECIMAL(38,0)) AS BIGINT) END) IS NULL THEN 'metacritic_rating'
              WHEN (CASE WHEN reviewer_rating IS NULL OR reviewer_rating = '' THEN 0 WHEN regexp_full_match(reviewer_rating, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(reviewer_rating AS DECIMAL(38,0)) AS BIGINT) END) IS NULL THEN 'reviewer_rating'
              WHEN (CAST(CASE WHEN positivity_ratio IS NULL OR positivity_ratio = '' THEN 0 WHEN regexp_full_match(positivity_ratio, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(positivity_ratio AS DECIMAL(17,14)) END AS DECIMAL(17,14))) IS NULL THEN 'positivity_ratio'
              WHEN (CAST(CASE WHEN to_beat_main IS NULL OR to_beat_main = '' THEN 0 WHEN regexp_full_match(to_beat_main, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(to_beat_main AS DECIMAL(6,2)) END AS DECIMAL(6,2))) IS NULL THEN 'to_beat_main'
              WHEN (CAST(CASE WHEN to_beat_extra IS NULL OR to_beat_extra = '' THEN 0 WHEN regexp_full_match(to_beat_extra, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(to_beat_extra AS DECIMAL(6,2)) END AS DECIMAL(6,2))) IS NULL THEN 'to_beat_extra'
              WHEN (CAST(CASE WHEN to_beat_completionist IS NULL OR to_beat_completionist = '' THEN 0 WHEN regexp_full_match(to_beat_completionist, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(to_beat_completionist AS DECIMAL(7,2)) END AS DECIMAL(7,2))) IS NULL THEN 'to_beat_completionist'
              WHEN (CAST(CASE WHEN extra_content_length IS NULL OR extra_content_length = '' THEN 0 WHEN regexp_full_match(extra_content_length, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(extra_content_length AS DECIMAL(7,2)) END AS DECIMAL(7,2))) IS NULL THEN 'extra_content_length'
              WHEN length(tags) > 2048 THEN 'tags' END AS bad_column,
         'stage.ratings_all' AS source_table,
         CAST(timezone('UTC', received_at) AS DATE) AS insert_date
  FROM rating_rows
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_v ORDER BY received_at DESC, file_name DESC, row_no DESC) AS newest,
         min(insert_date) OVER (PARTITION BY id_v) AS first_date
  FROM typed WHERE bad_column IS NULL AND id_v IS NOT NULL
),
latest AS (SELECT * FROM ranked WHERE newest = 1)
SELECT c.id,
       CASE WHEN l.id_v IS NULL THEN c.name ELSE l.name_v END AS name,
       CASE WHEN l.id_v IS NULL THEN c.year ELSE l.year_v END AS year,
       CASE WHEN l.id_v IS NULL THEN c.metacritic_rating ELSE l.metacritic_rating_v END AS metacritic_rating,
       CASE WHEN l.id_v IS NULL THEN c.reviewer_rating ELSE l.reviewer_rating_v END AS reviewer_rating,
       CASE WHEN l.id_v IS NULL THEN c.positivity_ratio ELSE l.positivity_ratio_v END AS positivity_ratio,
       CASE WHEN l.id_v IS NULL THEN c.to_beat_main ELSE l.to_beat_main_v END AS to_beat_main,
       CASE WHEN l.id_v IS NULL THEN c.to_beat_extra ELSE l.to_beat_extra_v END AS to_beat_extra,
       CASE WHEN l.id_v IS NULL THEN c.to_beat_completionist ELSE l.to_beat_completionist_v END AS to_beat_completionist,
       CASE WHEN l.id_v IS NULL THEN c.extra_content_length ELSE l.extra_content_length_v END AS extra_content_length,
       CASE WHEN l.id_v IS NULL THEN c.tags ELSE l.tags_v END AS tags,
       c.source_table, c.insert_date
FROM rating_core c LEFT JOIN latest l ON c.id = l.id_v
UNION ALL
SELECT id_v, name_v, year_v, metacritic_rating_v, reviewer_rating_v, positivity_ratio_v, to_beat_main_v, to_beat_extra_v, to_beat_completionist_v, extra_content_length_v, tags_v, source_table, first_date
FROM latest WHERE id_v NOT IN (SELECT id FROM rating_core WHERE id IS NOT NULL)
UNION ALL
SELECT id_v, name_v, year_v, metacritic_rating_v, reviewer_rating_v, positivity_ratio_v, to_beat_main_v, to_beat_extra_v, to_beat_completionist_v, extra_content_length_v, tags_v, source_table, insert_date
FROM typed WHERE bad_column IS NULL AND id_v IS NULL
