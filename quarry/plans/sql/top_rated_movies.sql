WITH
-- include: current_ratings,
s AS (SELECT movie_id, count(*) AS count, avg(rating) AS avg_rating FROM current_ratings GROUP BY 1 HAVING count(*) > 100)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, count DESC, movie_id) AS INTEGER) AS rank,
       s.movie_id, count, avg_rating, m.title, m.genres
FROM s JOIN movies m USING (movie_id)
ORDER BY avg_rating DESC, count DESC, movie_id LIMIT 10
