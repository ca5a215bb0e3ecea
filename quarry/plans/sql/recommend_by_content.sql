WITH
-- include: current_ratings,
cur AS (SELECT * FROM current_ratings WHERE movie_id IN (SELECT movie_id FROM movies)),
t AS (SELECT user_id AS target_id FROM cur GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 5),
tags AS (
    SELECT movie_id, unnest(string_split(genres, '|')) AS tag FROM movies WHERE genres <> '(no genres listed)'
), prof AS (
    SELECT t.target_id, tags.tag, sum(c.rating) AS w
    FROM t JOIN cur c ON c.user_id = t.target_id JOIN tags USING (movie_id) GROUP BY ALL
), tot AS (SELECT target_id, sum(w) AS total FROM prof GROUP BY 1),
sc AS (
    SELECT t.target_id, m.movie_id, coalesce(sum(p.w), 0) AS w
    FROM t CROSS JOIN movies m LEFT JOIN tags g ON g.movie_id = m.movie_id
    LEFT JOIN prof p ON p.target_id = t.target_id AND p.tag = g.tag
    GROUP BY ALL
), s2 AS (
    SELECT sc.target_id, movie_id, CASE WHEN coalesce(total, 0) = 0 THEN NULL ELSE w / total END AS score
    FROM sc LEFT JOIN tot USING (target_id)
)
SELECT target_id, rank, movie_id, score FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY target_id ORDER BY score DESC NULLS LAST, movie_id) AS INTEGER) AS rank
    FROM s2) WHERE rank <= 20
