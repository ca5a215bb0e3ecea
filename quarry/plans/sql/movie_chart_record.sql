WITH
-- include: current_ratings,
charts AS (
  SELECT movie_id, date_trunc('month', make_timestamp(timestamp * 1000000)) AS month, count(*) AS n
  FROM current_ratings GROUP BY ALL),
places AS (SELECT movie_id, row_number() OVER (PARTITION BY month ORDER BY n DESC, movie_id) AS place FROM charts)
SELECT movie_id, count(*) FILTER (place = 1) AS months_first, count(*) FILTER (place <= 2) AS months_top2,
       count(*) FILTER (place <= 4) AS months_top4, count(*) AS months_rated,
       16 * months_first + 8 * months_top2 + 4 * months_top4 + months_rated AS past_performance
FROM places GROUP BY movie_id
