WITH own AS (
  SELECT movie_id, list_filter(string_split(genres, '|'), lambda g: g <> '' AND g <> '(no genres listed)') AS o FROM movies),
names AS (SELECT list_sort(list(DISTINCT g)) AS genre_names FROM (SELECT unnest(o) AS g FROM own))
SELECT movie_id, genre_names, list_transform(genre_names, lambda g: list_contains(o, g)::int) AS indicators
FROM own, names
