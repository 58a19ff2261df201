SELECT id, count(*) AS n_rows FROM rating_core GROUP BY id HAVING count(*) > 1 OR id IS NULL
