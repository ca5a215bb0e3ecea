WITH
-- include: current_ratings,
pu AS (SELECT user_id, count(*) AS c FROM current_ratings GROUP BY 1),
pm AS (SELECT movie_id, count(*) AS c FROM current_ratings GROUP BY 1)
SELECT (SELECT count(*) FROM ratings) AS row_count,
       (SELECT count(*) FROM current_ratings) AS current_ratings,
       (SELECT count(*) FROM pu) AS users, (SELECT count(*) FROM pm) AS movies,
       (SELECT count(*) FROM pu WHERE c > 10) AS active_users,
       (SELECT count(*) FROM pm WHERE c > 100) AS popular_movies,
       (SELECT count(*) FROM current_ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie_ratings,
       (SELECT make_timestamp(min(timestamp) * 1000000) FROM ratings) AS first_at,
       (SELECT make_timestamp(max(timestamp) * 1000000) FROM ratings) AS last_at,
       (SELECT avg(rating) FROM current_ratings) AS mean_rating
