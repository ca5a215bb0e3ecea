WITH
-- include: current_ratings,
g AS (
    SELECT c.rating, year(make_timestamp(c.timestamp * 1000000)) AS y, unnest(string_split(m.genres, '|')) AS genre,
           m.genres AS raw
    FROM current_ratings c JOIN movies m USING (movie_id)
), w AS (
    SELECT genre, avg(rating) FILTER (WHERE y = 2023) AS mean_2023, avg(rating) FILTER (WHERE y = 2024) AS mean_2024
    FROM g WHERE raw <> '(no genres listed)' GROUP BY 1
), r AS (
    SELECT *, CASE WHEN mean_2023 IS NULL AND mean_2024 IS NULL THEN NULL
                   ELSE (coalesce(mean_2023, 0) + coalesce(mean_2024, 0))
                        / ((mean_2023 IS NOT NULL)::INT + (mean_2024 IS NOT NULL)::INT) END AS row_mean
    FROM w
)
SELECT genre, mean_2023, mean_2024, row_mean,
       CAST(row_number() OVER (ORDER BY row_mean DESC NULLS LAST, genre) AS INTEGER) AS rank
FROM r
