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
core_ids AS (SELECT DISTINCT id FROM rating_core WHERE id IS NOT NULL),
first_valid AS (
  SELECT id_v AS id, min(received_at) AS first_at FROM typed
  WHERE bad_column IS NULL AND id_v IS NOT NULL GROUP BY id_v
),
classified AS (
  SELECT t.*,
    CASE WHEN t.id_v IS NOT NULL AND (c.id IS NOT NULL OR f.first_at < t.received_at) THEN 'matched'
         WHEN t.bad_column IS NULL THEN 'appended' ELSE 'quarantined' END AS status
  FROM typed t
  LEFT JOIN core_ids c ON t.id_v = c.id
  LEFT JOIN first_valid f ON t.id_v = f.id
),
core_after AS (
  SELECT id, name, year, metacritic_rating, reviewer_rating, positivity_ratio, to_beat_main, to_beat_extra,
         to_beat_completionist, extra_content_length, tags, source_table, insert_date FROM rating_core
  UNION ALL
  SELECT id_v AS id, name_v AS name, year_v AS year, metacritic_rating_v AS metacritic_rating, reviewer_rating_v AS reviewer_rating, positivity_ratio_v AS positivity_ratio, to_beat_main_v AS to_beat_main, to_beat_extra_v AS to_beat_extra, to_beat_completionist_v AS to_beat_completionist, extra_content_length_v AS extra_content_length, tags_v AS tags, source_table, insert_date FROM classified WHERE status = 'appended'
)
SELECT * FROM core_after
