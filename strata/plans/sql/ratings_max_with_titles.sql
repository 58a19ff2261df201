WITH best AS (
  SELECT year, max(metacritic_rating) AS m FROM rating_core WHERE year <> 0 GROUP BY year HAVING max(metacritic_rating) > 0
)
SELECT DISTINCT c.year, c.id, c.name, c.metacritic_rating
FROM rating_core c JOIN best b ON c.year = b.year AND c.metacritic_rating = b.m
