WITH tagged AS (
  SELECT unnest(list_distinct(string_split(tags, '|'))) AS tag, metacritic_rating, reviewer_rating, to_beat_main
  FROM rating_core
)
SELECT tag, count(*) AS games,
       avg(nullif(metacritic_rating, 0)) AS avg_metacritic_rating,
       avg(nullif(reviewer_rating, 0)) AS avg_reviewer_rating,
       avg(nullif(to_beat_main, 0)) AS avg_to_beat_main
FROM tagged WHERE tag <> '' GROUP BY tag
