SELECT user_id, movie_id, rating, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY timestamp DESC, rating DESC) AS rn
    FROM ratings) WHERE rn = 1
