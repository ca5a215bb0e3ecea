WITH
-- include: current_ratings,
t AS (SELECT user_id AS target_id FROM current_ratings GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 5),
p AS (
    SELECT t.target_id, o.user_id, a.rating AS x, o.rating AS y
    FROM t JOIN current_ratings a ON a.user_id = t.target_id
    JOIN current_ratings o ON o.movie_id = a.movie_id AND o.user_id <> t.target_id
), s AS (
    SELECT target_id, user_id, count(*) AS co_rated, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx,
           sum(y * y) AS syy, sum(x * y) AS sxy FROM p GROUP BY ALL
), top AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY co_rated DESC, user_id) AS rk FROM s)
    WHERE rk <= 100
)
SELECT target_id, user_id, co_rated,
       CASE WHEN sxx - sx * sx / co_rated <= 0 OR syy - sy * sy / co_rated <= 0 THEN 0.0
            ELSE (sxy - sx * sy / co_rated) / sqrt((sxx - sx * sx / co_rated) * (syy - sy * sy / co_rated)) END AS similarity
FROM top
