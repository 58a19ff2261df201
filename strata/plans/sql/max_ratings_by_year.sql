SELECT year, COALESCE(max(metacritic_rating), 0) AS max_metacritic_rating, max(reviewer_rating) AS max_reviewer_rating
FROM rating_core WHERE year <> 0 GROUP BY year
